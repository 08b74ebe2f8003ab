SELECT
    name,
    CASE WHEN lap_end_position = 1 THEN 'leading' ELSE 'following' END AS role,
    row_number() OVER (PARTITION BY name, role ORDER BY laptime, result_id, lap)::INTEGER AS lap_rank,
    laptime, result_id, lap, season, competition, event
FROM $extract_laptimes
WHERE name IS NOT NULL
QUALIFY lap_rank <= 25
