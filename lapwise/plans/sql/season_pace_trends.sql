SELECT *, lag(season) OVER earlier AS previous_season, lag(median_laptime) OVER earlier AS previous_median
FROM (
    SELECT
        event, gender, season,
        count(*) AS laps,
        min(laptime) AS best_laptime,
        median(laptime) AS median_laptime,
        avg((position_change > 0)::INTEGER) AS pass_rate
    FROM $extract_laptimes
    GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY event, gender ORDER BY season)
