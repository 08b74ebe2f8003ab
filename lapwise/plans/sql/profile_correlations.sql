WITH names AS (
    SELECT DISTINCT column_name FROM $combined_cells WHERE is_numeric
), filled AS (
    SELECT result_id, column_name, number FROM $combined_cells WHERE number IS NOT NULL
), measured AS (
    SELECT
        a.column_name AS column_a,
        b.column_name AS column_b,
        count(*) AS n,
        CASE WHEN min(a.number) < max(a.number) AND min(b.number) < max(b.number) THEN corr(a.number, b.number) END AS r
    FROM filled AS a
    JOIN filled AS b ON a.result_id = b.result_id AND a.column_name < b.column_name
    GROUP BY ALL
)
SELECT a.column_name AS column_a, b.column_name AS column_b, coalesce(n, 0) AS n, r AS correlation
FROM names AS a
JOIN names AS b ON a.column_name < b.column_name
LEFT JOIN measured ON measured.column_a = a.column_name AND measured.column_b = b.column_name
