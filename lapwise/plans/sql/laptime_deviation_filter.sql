SELECT
    result_id, lap, laptime,
    avg(laptime) OVER alike AS group_mean,
    stddev_samp(laptime) OVER alike AS group_stddev,
    (abs(laptime - group_mean) > 3 * group_stddev + 1e-10) IS NOT TRUE AS kept_by_deviation,
    laptime > 7.8 AS kept_by_limit
FROM $athlete_lap_cells
WHERE laptime IS NOT NULL AND NOT (lap = 1 AND event IN ('500m', '1500m', '5000m', '5000mRelay'))
WINDOW alike AS (PARTITION BY event, gender, lap)
