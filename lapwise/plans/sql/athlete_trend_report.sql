WITH groups AS (
    SELECT
        name, chart, event, subgroup,
        list(micros) AS members,
        min(micros) - CASE WHEN min(micros) = max(micros) THEN 500000 ELSE 0 END AS low,
        coalesce(nullif(max(micros) - min(micros), 0), 1000000) AS span
    FROM $chart_values
    WHERE event IN ('500m', '1000m', '1500m')
    GROUP BY ALL
)
SELECT
    name, chart, event, subgroup,
    bin::INTEGER AS bin,
    (low + (bin - 1) * span / 10) / 1e6 AS bin_start,
    (low + bin * span / 10) / 1e6 AS bin_end,
    len([v FOR v IN members IF (v - low) * 10 >= (bin - 1) * span AND ((v - low) * 10 < bin * span OR bin = 10)]) AS n
FROM (SELECT *, unnest(range(1, 11)) AS bin FROM groups)
