WITH laps AS (
    SELECT
        *,
        CASE event WHEN '500m' THEN 5 WHEN '1000m' THEN 9 WHEN '1500m' THEN 14 END AS distance,
        lap_position IS DISTINCT FROM lag(lap_position) OVER (PARTITION BY result_id ORDER BY lap) AS moved
    FROM $athlete_lap_cells
), paths AS (
    SELECT result_id, string_agg(lap_position::VARCHAR, '-' ORDER BY lap) FILTER (moved) AS pattern
    FROM laps
    WHERE lap <= distance
    GROUP BY result_id, distance
    HAVING count(lap_position) = distance
), patterns AS (
    SELECT event, pattern, count(*) AS starts, count(*) FILTER (place_number = 1) AS wins
    FROM paths
    JOIN $individual_results USING (result_id)
    GROUP BY ALL
)
SELECT *, wins / starts AS win_rate, wins / sum(wins) OVER (PARTITION BY event) AS share_of_wins
FROM patterns
WHERE wins > 0
