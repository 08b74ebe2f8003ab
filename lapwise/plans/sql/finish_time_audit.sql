WITH races AS (
    SELECT season, competition, event, instance_of_event_in_competition, gender, round, race, max(lap) AS lap
    FROM $standing_splits
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    result_id, name, event, start_pos, finish_time, lap AS last_lap, elapsed::DOUBLE AS last_elapsed,
    finish_time - elapsed AS gap,
    CASE
        WHEN gap > 0 AND lap * 111.12 < try_cast(regexp_extract(event, '^([0-9]+)m', 1) AS INTEGER)
            THEN 'splits_cut_short'
        ELSE 'contradiction'
    END AS finding
FROM $timed_finishes
JOIN races USING (season, competition, event, instance_of_event_in_competition, gender, round, race)
JOIN $clocked_cells
    USING (season, competition, event, instance_of_event_in_competition, gender, round, race, start_pos, lap)
WHERE abs(finish_time::DECIMAL(20, 9) - elapsed) > 0.1
