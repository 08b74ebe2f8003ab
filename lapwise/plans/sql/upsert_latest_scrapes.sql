SELECT min(result_id) AS result_id, * EXCLUDE (result_id)
FROM (
    SELECT *
    FROM race_results
    QUALIFY scraped_at = max(scraped_at) OVER (
        PARTITION BY season, competition, event, instance_of_event_in_competition, gender, round, race
    )
)
GROUP BY ALL
