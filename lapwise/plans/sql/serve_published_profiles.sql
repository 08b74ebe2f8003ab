(
    WITH profile_requests AS (
        SELECT DISTINCT 0 AS request_id, 'full' AS dataset, name, '1500m' AS event, 2 AS start_pos, 2 AS position_change
        FROM race_results
    )
    SELECT 'full' AS dataset, * EXCLUDE (requests) FROM $local_answer_profile_requests
)
UNION ALL
(
    WITH profile_requests AS (
        SELECT 0 AS request_id, 'light' AS dataset, name, 'All' AS event, 1 AS start_pos, 1 AS position_change
        FROM featured_athletes
    )
    SELECT 'light', * EXCLUDE (requests) FROM $local_answer_profile_requests
)
