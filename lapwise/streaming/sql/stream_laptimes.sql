SELECT result_id, name, event, lap, laptime, lap_start_position, lap_end_position, position_change
FROM $extract_laptimes
