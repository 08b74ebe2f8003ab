WITH finishers AS (
    SELECT
        season, competition, event, instance_of_event_in_competition, gender, round, race, name,
        arg_min(whole, result_id) AS place
    FROM race_results
    JOIN $numbers ON text = race_results.place
    WHERE event IN ('500m', '1000m', '1500m') AND whole >= 1
    GROUP BY ALL
)
SELECT
    a.name AS name_a,
    b.name AS name_b,
    count(*) AS meetings,
    count(*) FILTER (a.place < b.place) AS a_ahead,
    count(*) FILTER (b.place < a.place) AS b_ahead
FROM finishers AS a
JOIN finishers AS b USING (season, competition, event, instance_of_event_in_competition, gender, round, race)
WHERE a.name < b.name
GROUP BY ALL
