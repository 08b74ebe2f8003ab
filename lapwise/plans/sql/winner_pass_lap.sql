SELECT
    event,
    lap,
    count(*) AS winners,
    count(*) / sum(count(*)) OVER (PARTITION BY event) AS share,
    count(*) = max(count(*)) OVER (PARTITION BY event) AS most_frequent
FROM (
    SELECT event, max(lap) AS lap
    FROM $extract_laptimes
    WHERE place IN (SELECT text FROM $numbers WHERE whole = 1) AND lap_start_position > 1 AND lap_end_position = 1
    GROUP BY result_id, event
)
GROUP BY event, lap
