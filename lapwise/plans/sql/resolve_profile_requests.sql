WITH raced AS (
    SELECT name, list(event) AS events, list(start_pos) AS lanes
    FROM race_results
    WHERE event IN ('500m', '1000m', '1500m')
    GROUP BY name
), skated AS (
    SELECT name, list(DISTINCT position_change) AS changes FROM $extract_laptimes GROUP BY name
)
SELECT DISTINCT
    request_id,
    name,
    coalesce(q.dataset, 'full') AS dataset,
    events IS NOT NULL AND CASE coalesce(q.dataset, 'full')
        WHEN 'full' THEN true
        WHEN 'light' THEN featured IS TRUE
        ELSE false
    END AS found,
    CASE WHEN NOT found THEN NULL WHEN list_contains(events, q.event) THEN q.event ELSE 'All' END AS event,
    CASE WHEN NOT found THEN NULL WHEN list_contains(lanes, q.start_pos) THEN q.start_pos ELSE 1 END AS start_pos,
    CASE
        WHEN NOT found THEN NULL WHEN list_contains(changes, q.position_change) THEN q.position_change ELSE 1
    END AS position_change
FROM profile_requests AS q
LEFT JOIN raced USING (name)
LEFT JOIN skated USING (name)
LEFT JOIN (SELECT name, true AS featured FROM featured_athletes) USING (name)
