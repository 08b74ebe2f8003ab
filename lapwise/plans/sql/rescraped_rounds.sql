SELECT
    season, competition, event, instance_of_event_in_competition, gender, round,
    count(*) FILTER (scraped_at >= '2021-06-01') AS result_rows,
    gender IS NOT NULL AND min(scraped_at) < '2021-06-01' AS already_stored
FROM race_results
GROUP BY season, competition, event, instance_of_event_in_competition, gender, round
HAVING result_rows > 0
