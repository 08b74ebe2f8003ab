-- The figures are the metrics without bins.
SELECT
    name,
    metric,
    max(value) FILTER (after_batch = 2) AS old_value,
    max(value) FILTER (after_batch = 3) AS new_value
FROM $maintain_corrected_profiles
WHERE bin_start IS NULL
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
