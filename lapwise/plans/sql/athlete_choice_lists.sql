WITH races AS (
    SELECT * FROM race_results WHERE event IN ('500m', '1000m', '1500m') AND name IS NOT NULL
), seen AS (
    SELECT name, 'event' AS list_name, event AS option_value, [0, result_id, 0] AS moment FROM races
    UNION ALL
    SELECT name, 'event', 'All', [1, 0, 0] FROM races
    UNION ALL
    SELECT name, 'start_pos', start_pos::VARCHAR, [0, result_id, 0] FROM races
    UNION ALL
    SELECT name, 'position_change', position_change::VARCHAR, [0, result_id, lap]
    FROM $extract_laptimes
    WHERE name IN (SELECT name FROM races)
)
SELECT
    name,
    list_name,
    row_number() OVER (PARTITION BY name, list_name ORDER BY min(moment))::INTEGER AS option_no,
    option_value
FROM seen
GROUP BY name, list_name, option_value
