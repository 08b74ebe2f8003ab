WITH laps AS (
    SELECT *, (laptime * 1e6)::BIGINT AS micros FROM $extract_laptimes WHERE event = '1500m' AND name IS NOT NULL
), previous AS (
    SELECT
        name, season, competition, instance_of_event_in_competition, gender, round, race,
        lap + 1 AS lap, arg_min(micros, result_id) AS previous_micros
    FROM laps
    GROUP BY ALL
), passes AS (
    SELECT name, lap, previous_micros - micros AS gain
    FROM laps
    LEFT JOIN previous USING (name, season, competition, instance_of_event_in_competition, gender, round, race, lap)
    WHERE lap BETWEEN 2 AND 4 AND lap_start_position > 1 AND lap_end_position = 1
)
SELECT
    name,
    count(lap) AS passes,
    count(gain) AS matched,
    coalesce(round_even(sum(gain) / (1000 * count(gain)), 0) / 1000, 0) + 0 AS speed_up
FROM (SELECT DISTINCT name FROM laps)
LEFT JOIN passes USING (name)
GROUP BY name
