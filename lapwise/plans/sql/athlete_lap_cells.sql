SELECT result_id, lap, split_id, name, event, gender, lap_position, laptime, elapsed_text
FROM race_results
JOIN $standing_lap_counts USING (season, competition, event, instance_of_event_in_competition, gender, round, race)
JOIN $lane_cells USING (season, competition, event, instance_of_event_in_competition, gender, round, race, start_pos)
WHERE laps >= 2 AND lap BETWEEN 1 AND 45
