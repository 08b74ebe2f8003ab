SELECT r.result_id, r.name, r.event, r.laps_of_split_data, count(lap) AS timed_laps, sum(laptime) AS total_laptime
FROM $result_lap_counts AS r
LEFT JOIN $extract_laptimes USING (result_id)
WHERE r.name IN (SELECT name FROM featured_athletes)
GROUP BY ALL
