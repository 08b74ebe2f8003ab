WITH starts AS (
    SELECT
        name,
        round_even(sum((lap_1_laptime * 1e6)::BIGINT) / (1000 * count(lap_1_laptime)), 0) / 1000 AS half_lap_mean
    FROM $individual_results
    WHERE event = '500m'
    GROUP BY name
), led AS (
    SELECT name, round_even(sum((laptime * 1e6)::BIGINT) / (10000 * count(*)), 0) / 100 AS leading_pace
    FROM $extract_laptimes
    WHERE event = '1500m' AND lap BETWEEN 2 AND 4 AND lap_start_position = 1 AND lap_end_position = 1
    GROUP BY name
)
SELECT
    name, races, half_lap_mean, fastest_leading, fastest_following, leading_pace,
    coalesce(speed_up, 0) AS pace_instigation
FROM $races_per_athlete
LEFT JOIN starts USING (name)
LEFT JOIN (SELECT name, top25_mean AS fastest_leading FROM $top_lap_means WHERE role = 'leading') USING (name)
LEFT JOIN (SELECT name, top25_mean AS fastest_following FROM $top_lap_means WHERE role = 'following') USING (name)
LEFT JOIN led USING (name)
LEFT JOIN $pace_instigation_1500m USING (name)
