SELECT
    split_id, start_pos, lap, lap_text,
    CASE WHEN laptime IS NULL THEN 'missing' ELSE 'implausible' END AS reason,
    by_clock::DOUBLE AS laptime
FROM $clocked_cells AS c
WHERE (c.laptime > 7.8) IS NOT TRUE
    AND by_clock > 7.8
    AND (lap > 1 OR event NOT IN ('500m', '1500m', '5000m', '5000mRelay'))
