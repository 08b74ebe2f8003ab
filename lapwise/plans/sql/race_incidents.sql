WITH lanes AS (
    SELECT *, round(laptime * 1e6) AS micros, micros - median(micros) OVER (PARTITION BY split_id) AS lost
    FROM $lap_splits_long
    QUALIFY count(laptime) OVER (PARTITION BY split_id) >= 3
)
SELECT result_id, lap, name, event, place, laptime, lost / 1e6 AS seconds_lost
FROM race_results
JOIN lanes USING (season, competition, event, instance_of_event_in_competition, gender, round, race, start_pos)
WHERE lost >= 3e6
