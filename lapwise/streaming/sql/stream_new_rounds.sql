SELECT
    season, competition, event, instance_of_event_in_competition, gender, round,
    min(scraped_at) AS first_scraped_at,
    max(scraped_at) AS last_scraped_at,
    count(*) AS result_rows,
    max(race) AS last_race
FROM race_results
GROUP BY ALL
