SELECT
    r.* EXCLUDE (scraped_at),
    c.lap,
    c.laptime,
    CASE WHEN c.lap = 1 THEN r.start_pos ELSE b.lap_position END AS lap_start_position,
    c.lap_position AS lap_end_position,
    lap_start_position - lap_end_position AS position_change
FROM race_results AS r
JOIN $athlete_lap_cells AS c ON c.result_id = r.result_id
LEFT JOIN $athlete_lap_cells AS b ON b.result_id = c.result_id AND b.lap = c.lap - 1
WHERE c.laptime > 7.8 AND NOT (c.lap = 1 AND r.event IN ('500m', '1500m', '5000m', '5000mRelay'))
