-- The results of the individual events, with their place as a number and their first lap.
SELECT r.*, p.whole AS place_number, c.lap_position AS lap_1_position, c.laptime AS lap_1_laptime
FROM race_results AS r
LEFT JOIN $numbers AS p ON p.text = r.place
LEFT JOIN $athlete_lap_cells AS c ON c.result_id = r.result_id AND c.lap = 1
WHERE r.event IN ('500m', '1000m', '1500m')
