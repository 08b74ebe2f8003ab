-- The rank correlations of the combined table by their definitions. It lists all pairs of rows: for small tables only.
WITH names AS (
    SELECT DISTINCT column_name FROM $combined_cells WHERE is_numeric
), filled AS (
    SELECT result_id, column_name, number FROM $combined_cells WHERE number IS NOT NULL
), ranked AS (
    SELECT
        a.column_name AS column_a,
        b.column_name AS column_b,
        rank() OVER by_a + count(*) OVER by_a AS x,
        rank() OVER by_b + count(*) OVER by_b AS y
    FROM filled AS a
    JOIN filled AS b ON a.result_id = b.result_id AND a.column_name < b.column_name
    WINDOW by_a AS (PARTITION BY a.column_name, b.column_name ORDER BY a.number),
        by_b AS (PARTITION BY a.column_name, b.column_name ORDER BY b.number)
), rho AS (
    SELECT column_a, column_b, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM ranked
    GROUP BY ALL
), tau AS (
    SELECT
        column_a, column_b,
        sum(sign(i.x - j.x) * sign(i.y - j.y)) / nullif(sqrt(count_if(i.x != j.x) * count_if(i.y != j.y)), 0) AS t
    FROM ranked AS i
    JOIN ranked AS j USING (column_a, column_b)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n, 0) AS n, r AS spearman, t AS kendall
FROM names AS a (column_a)
JOIN names AS b (column_b) ON column_a < column_b
LEFT JOIN rho USING (column_a, column_b)
LEFT JOIN tau USING (column_a, column_b)
