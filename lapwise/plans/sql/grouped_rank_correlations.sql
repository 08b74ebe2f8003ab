-- Over a table observations(subject, x, y) without nulls, which the using statement defines.
WITH cells AS (
    SELECT subject, x, y, count(*)::DOUBLE AS n FROM observations GROUP BY ALL
), pairs AS (
    SELECT
        subject,
        sum(a.n * b.n * ((a.x < b.x AND a.y < b.y)::INTEGER - (a.x < b.x AND a.y > b.y)::INTEGER)) AS agreement,
        sum(a.n * b.n) FILTER (a.x < b.x) * sum(a.n * b.n) FILTER (a.y < b.y) AS scale
    FROM cells AS a
    JOIN cells AS b USING (subject)
    GROUP BY subject
), ranked AS (
    SELECT
        subject,
        count(*) OVER (PARTITION BY subject, x) AS t,
        count(*) OVER (PARTITION BY subject, y) AS u,
        rank() OVER (PARTITION BY subject ORDER BY x) AS first_x,
        rank() OVER (PARTITION BY subject ORDER BY y) AS first_y
    FROM observations
), moments AS (
    SELECT
        subject,
        count(*) AS n,
        count(DISTINCT first_x) AS distinct_x,
        corr(first_x + t / 2, first_y + u / 2) AS rho,
        (n * (n - 1) * (2 * n + 5) - sum((t - 1) * (2 * t + 5)) - sum((u - 1) * (2 * u + 5))) / 18
        + sum((t - 1) * (t - 2)) * sum((u - 1) * (u - 2)) / greatest(9 * n * (n - 1) * (n - 2), 1)
        + sum(t - 1) * sum(u - 1) / greatest(2 * n * (n - 1), 1) AS variance
    FROM ranked
    GROUP BY subject
)
SELECT
    unnest(subject), n, distinct_x,
    CASE WHEN scale > 0 THEN rho END AS spearman,
    agreement / sqrt(scale) AS kendall,
    CASE WHEN scale > 0 THEN agreement / sqrt(variance) END AS z_score
FROM moments
JOIN pairs USING (subject)
