SELECT
    result_id,
    first_step::INTEGER AS first_step,
    last_step::INTEGER AS last_step,
    avg(series[step + 1]) AS mean,
    stddev_pop(series[step + 1]) AS stddev,
    regr_slope(series[step + 1], step) AS slope
FROM $model_features, range(10) AS f (first_step), range(10) AS l (last_step), range(10) AS s (step)
WHERE first_step < last_step AND step BETWEEN first_step AND last_step
GROUP BY ALL
