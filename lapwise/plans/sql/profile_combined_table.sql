SELECT
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS missing,
    count(DISTINCT text) AS distinct_values,
    CASE WHEN is_numeric THEN count(*) FILTER (number = 0) END AS zeros,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean,
    stddev_samp(number) AS stddev
FROM $combined_cells
GROUP BY column_name, is_numeric
