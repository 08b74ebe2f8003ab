SELECT * FROM $lane_cells WHERE coalesce(position_text, lap_text, elapsed_text) IS NOT NULL
