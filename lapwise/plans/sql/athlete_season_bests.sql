WITH judged AS (
    SELECT *, finish_time / median(finish_time) OVER (PARTITION BY event) BETWEEN 0.75 AND 3 AS believable
    FROM $timed_finishes
    WHERE name IS NOT NULL AND event IN ('500m', '1000m', '1500m')
        AND result_id IN (SELECT result_id FROM $upsert_latest_scrapes)
), seasons AS (
    SELECT
        name, event, season,
        count(*) FILTER (believable) AS timed_races,
        count(*) FILTER (NOT believable) AS implausible_times,
        min(finish_time) FILTER (believable) AS season_best,
        min(season_best) OVER (PARTITION BY name, event ORDER BY season) AS personal_best
    FROM judged
    GROUP BY name, event, season
)
SELECT *, lag(personal_best) OVER (PARTITION BY name, event ORDER BY season) - personal_best AS improvement
FROM seasons
