SELECT split_id, start_pos, 'bad_position' AS fault, lap
FROM $lap_splits_long
WHERE position_text IS NOT NULL AND position_text NOT IN (SELECT text FROM $numbers WHERE whole IS NOT NULL)
UNION ALL
SELECT split_id, start_pos, 'bad_laptime', lap
FROM $lap_splits_long
WHERE lap_text IS NOT NULL AND lap_text NOT IN (SELECT text FROM $numbers)
UNION ALL
SELECT split_id, start_pos, 'shared_position', lap
FROM $lap_splits_long
QUALIFY count(lap_position) OVER (PARTITION BY split_id, lap_position) > 1
UNION ALL
SELECT split_id, start_pos, 'time_mismatch', lap
FROM $clocked_cells
WHERE abs(by_clock - laptime::DECIMAL(20, 9)) > 0.02
