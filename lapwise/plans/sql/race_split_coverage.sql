WITH results AS (
    SELECT season, competition, event, instance_of_event_in_competition, gender, round, race, count(*) AS results
    FROM race_results
    GROUP BY ALL
), splits AS (
    SELECT
        season, competition, event, instance_of_event_in_competition, gender, round, race,
        count(*) AS lines, list_sort(list(DISTINCT lap)) AS lap_list
    FROM race_splits
    GROUP BY ALL
)
SELECT
    season, competition, event, instance_of_event_in_competition, gender, round, race,
    coalesce(results, 0) AS result_rows,
    coalesce(lines, 0) AS split_rows,
    coalesce(len(lap_list), 0) AS laps,
    lap_list[-1] AS last_lap,
    CASE
        WHEN result_rows = 0 THEN 'no_results'
        WHEN laps = 0 THEN 'no_splits'
        WHEN laps = 1 THEN 'single_lap'
        WHEN lap_list != range(1, last_lap::BIGINT + 1) THEN 'gaps'
        ELSE 'complete'
    END AS status
FROM results
FULL JOIN splits USING (season, competition, event, instance_of_event_in_competition, gender, round, race)
WHERE gender IS NOT NULL AND race IS NOT NULL
