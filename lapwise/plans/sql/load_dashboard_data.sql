WITH combined AS (
    SELECT result_id, r.name, r.event, r.competition, sum(laptime) AS seconds
    FROM race_results AS r
    LEFT JOIN $athlete_lap_cells USING (result_id)
    GROUP BY ALL
), listed AS (
    SELECT 'combined' AS table_name, name, competition, seconds FROM combined
    UNION ALL
    SELECT 'individual', name, competition, seconds FROM combined WHERE event IN ('500m', '1000m', '1500m')
    UNION ALL
    SELECT 'laptimes', name, competition, laptime FROM $extract_laptimes
), published AS (
    SELECT 'full' AS dataset, * FROM listed
    UNION ALL
    SELECT 'light', * FROM listed WHERE name IN (SELECT name FROM featured_athletes)
)
SELECT
    dataset,
    table_name,
    source,
    count(competition) AS row_count,
    count(DISTINCT competition) AS competitions,
    sum(seconds) AS laptime_sum
FROM (
    VALUES ('full', 'combined', 'csv'), ('full', 'individual', 'csv'), ('full', 'laptimes', 'snapshot'),
        ('light', 'combined', 'csv'), ('light', 'individual', 'csv'), ('light', 'laptimes', 'csv')
) AS wanted (dataset, table_name, source)
LEFT JOIN published USING (dataset, table_name)
GROUP BY ALL
