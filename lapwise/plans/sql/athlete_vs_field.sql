WITH genders AS (
    SELECT name, gender
    FROM race_results
    WHERE event IN ('500m', '1000m', '1500m') AND gender IS NOT NULL
    GROUP BY name, gender
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, gender) = 1
)
SELECT
    name, metric, gender, value,
    count(*) OVER field AS field_size,
    avg(value) OVER field AS field_mean,
    percent_rank() OVER (field ORDER BY value) AS share_faster
FROM $athlete_profile UNPIVOT (value FOR metric IN (half_lap_mean, fastest_leading, fastest_following, leading_pace))
LEFT JOIN genders USING (name)
WINDOW field AS (PARTITION BY metric, gender)
