-- The occupied lanes with their elapsed time, and the lap time that follows from the elapsed times.
WITH cells AS (
    SELECT
        c.*,
        nullif(CASE
            WHEN regexp_full_match(elapsed_text, '[0-9]+:[0-9]+(\.[0-9]+)?')
                THEN 60 * split_part(elapsed_text, ':', 1)::BIGINT + split_part(elapsed_text, ':', 2)::DECIMAL(20, 9)
            ELSE e.number::DECIMAL(20, 9)
        END, 0) AS elapsed
    FROM $lap_splits_long AS c
    LEFT JOIN $numbers AS e ON e.text = c.elapsed_text
)
SELECT c.*, c.elapsed - CASE WHEN c.lap = 1 THEN 0 ELSE b.elapsed END AS by_clock
FROM cells AS c
LEFT JOIN (SELECT * REPLACE (lap::BIGINT + 1 AS lap) FROM cells) AS b
    USING (season, competition, event, instance_of_event_in_competition, gender, round, race, start_pos, lap)
