SELECT min(result_id) AS first_result_id, count(*) AS copies, * EXCLUDE (result_id, scraped_at)
FROM race_results
GROUP BY ALL
HAVING count(*) > 1
