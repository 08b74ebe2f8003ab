-- All twelve lanes of every standing line, occupied or not.
SELECT c.*, nullif(p.whole, 0) AS lap_position, nullif(t.number, 0) AS laptime
FROM (
    SELECT
        split_id, season, competition, event, instance_of_event_in_competition, gender, round, race, lap,
        unnest(range(1, 13))::INTEGER AS start_pos,
        unnest([*COLUMNS('_position')]) AS position_text,
        unnest([*COLUMNS('_lap_time')]) AS lap_text,
        unnest([*COLUMNS('_elapsed_time')]) AS elapsed_text
    FROM $standing_splits
) AS c
LEFT JOIN $numbers AS p ON p.text = c.position_text
LEFT JOIN $numbers AS t ON t.text = c.lap_text
