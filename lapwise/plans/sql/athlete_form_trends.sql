WITH observations AS (
    SELECT struct_pack(name, event) AS subject, season AS x, min(laptime) AS y
    FROM $extract_laptimes
    WHERE name IS NOT NULL AND event IN ('500m', '1000m', '1500m')
    GROUP BY name, event, season, result_id
)
SELECT
    name, event, n AS races, distinct_x AS seasons, spearman, kendall, z_score,
    CASE
        WHEN abs(z_score) <= 1.96 THEN 'steady'
        WHEN z_score < 0 THEN 'faster'
        WHEN z_score > 0 THEN 'slower'
    END AS trend
FROM $local_grouped_rank_correlations
