-- Each kept version is rebuilt in full. Its number goes into the ids and the competition, to keep the two apart.
WITH delivered AS (
    SELECT
        *,
        CASE WHEN scraped_at < '2021-06-01' OR season < '2018-2019' THEN 1 WHEN season = '2018-2019' THEN 2 ELSE 3 END
            AS delivery
    FROM (FROM race_results UNION ALL BY NAME FROM race_splits)
), versioned AS (
    SELECT * REPLACE (result_id::HUGEINT * 4 + version AS result_id, version || competition AS competition)
    FROM delivered
    JOIN (VALUES (2), (3)) AS kept (version) ON delivery <= version
), writers AS (
    SELECT version, season, max(delivery) AS written_by FROM versioned GROUP BY ALL
), published AS (
    WITH race_results AS (
        SELECT * EXCLUDE (split_id, lap) FROM versioned WHERE split_id IS NULL
    ), race_splits AS (
        SELECT COLUMNS('^(split_id|season|competition|event|instance_|gender|round|race|lap|start_pos_)')
        FROM versioned
        WHERE split_id IS NOT NULL
    )
    SELECT version, 'combined' AS dataset, season, name, seconds
    FROM race_results
    LEFT JOIN (SELECT result_id, sum(laptime) AS seconds FROM $local_athlete_lap_cells GROUP BY ALL) USING (result_id)
    UNION ALL
    SELECT version, 'laptimes', season, name, laptime FROM $local_extract_laptimes
)
SELECT
    version, dataset, season, written_by,
    count(*) AS row_count,
    count(DISTINCT name) AS athletes,
    sum(seconds) AS laptime_sum
FROM published
JOIN writers USING (version, season)
GROUP BY ALL
