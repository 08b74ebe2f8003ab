SELECT
    column_name,
    count(number) AS n,
    quantile_cont(number, 0.05) AS p05,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    quantile_cont(number, 0.95) AS p95
FROM $combined_cells
WHERE is_numeric
GROUP BY column_name
