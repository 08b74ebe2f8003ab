WITH groups AS (
    SELECT name, event, list(micros // 1000000) AS members
    FROM $dashboard_chart_values
    WHERE chart = 'first_lap'
    GROUP BY ALL
)
SELECT
    name, event,
    bin::INTEGER AS bin,
    bin::DOUBLE - 0.5 AS bin_start,
    bin::DOUBLE + 0.5 AS bin_end,
    len([v FOR v IN members IF v = bin]) AS n,
    n / len(members) AS probability
FROM (SELECT *, unnest(range(list_min(members), list_max(members) + 1)) AS bin FROM groups)
