SELECT
    event, gender, start_pos,
    count(*) AS starts,
    count(*) FILTER (place_number = 1) AS wins,
    wins / starts AS win_rate,
    count(lap_1_position) AS timed_starts,
    avg(lap_1_position) AS mean_first_position,
    count(*) FILTER (lap_1_position = 1) / nullif(timed_starts, 0) AS lead_rate
FROM $individual_results
WHERE start_pos BETWEEN 1 AND 12
GROUP BY event, gender, start_pos
