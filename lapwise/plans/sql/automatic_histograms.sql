WITH groups AS (
    SELECT
        name, chart, event, subgroup,
        list(micros) AS members,
        min(micros) AS smallest,
        max(micros) - min(micros) AS extent,
        quantile_cont(micros, 0.75) - quantile_cont(micros, 0.25) AS iqr,
        count(*) AS size
    FROM $dashboard_chart_values
    GROUP BY ALL
), grids AS (
    SELECT
        *,
        CASE WHEN round(cbrt(size)) ** 3 = size THEN round(cbrt(size)) ELSE cbrt(size) END AS root,
        CASE
            WHEN extent = 0 THEN 1
            ELSE greatest(ceil(log2(size) + 1), CASE WHEN iqr > 0 THEN ceil(extent * root / (2 * iqr)) END)
        END::BIGINT AS bins,
        CASE WHEN extent = 0 THEN smallest - 500000 ELSE smallest END AS low,
        CASE WHEN extent = 0 THEN 1000000 ELSE extent END AS span
    FROM groups
)
SELECT
    name, chart, event, subgroup,
    bin::INTEGER AS bin,
    (low + (bin - 1) * span / bins) / 1e6 AS bin_start,
    (low + bin * span / bins) / 1e6 AS bin_end,
    len([
        v FOR v IN members
        IF (v - low) * bins >= (bin - 1) * span AND ((v - low) * bins < bin * span OR bin = bins)
    ]) AS n
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin FROM grids)
