SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text)::INTEGER AS value_rank,
    text AS value,
    count(*) AS n,
    count(*) / (SELECT count(*) FROM race_results) AS share
FROM $combined_cells
WHERE text IS NOT NULL AND NOT suffix(column_name, '_laptime')
GROUP BY column_name, text
QUALIFY value_rank <= 10
