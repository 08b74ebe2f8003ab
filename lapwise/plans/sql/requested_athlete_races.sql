WITH selections AS (
    SELECT DISTINCT name, event AS selected_event FROM $resolve_profile_requests WHERE found
), timed AS (
    SELECT result_id, list(lap ORDER BY lap) AS laps, list(laptime ORDER BY lap) AS laptimes
    FROM $extract_laptimes
    GROUP BY result_id
)
SELECT
    selected_event, result_id, name,
    season, competition, event, instance_of_event_in_competition, gender, round, race, start_pos, place, qual,
    coalesce(laps, []) AS laps,
    coalesce(laptimes, []) AS laptimes
FROM selections
JOIN race_results USING (name)
LEFT JOIN timed USING (result_id)
WHERE event IN ('500m', '1000m', '1500m') AND selected_event IN (event, 'All')
