WITH starts AS (
    SELECT
        name,
        round(lap_1_laptime * 1e6) AS micros,
        quantile_cont(micros, 0.25) OVER (PARTITION BY name) AS low,
        quantile_cont(micros, 0.75) OVER (PARTITION BY name) AS high,
        micros < low - 1.5 * (high - low) OR micros > high + 1.5 * (high - low) AS is_outlier
    FROM $individual_results
    WHERE event = '500m' AND name IS NOT NULL AND lap_1_laptime IS NOT NULL
)
SELECT
    name,
    count(*) AS starts,
    count(*) FILTER (is_outlier) AS outliers,
    low / 1e6 AS q1,
    high / 1e6 AS q3,
    avg(micros) / 1e6 AS raw_mean,
    avg(micros) FILTER (NOT is_outlier) / 1e6 AS robust_mean
FROM starts
GROUP BY name, low, high
