SELECT *
FROM (
    SELECT
        name,
        CASE WHEN lap_end_position = 1 THEN 'leading' ELSE 'following' END AS role,
        count(*) AS laps,
        min(laptime) AS best_laptime
    FROM $extract_laptimes
    GROUP BY ALL
)
JOIN $top_lap_means USING (name, role)
