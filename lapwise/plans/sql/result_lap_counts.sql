-- The columns that the combined table has before its laps.
SELECT
    r.* EXCLUDE (scraped_at),
    CASE WHEN gender IS NOT NULL THEN coalesce(laps, 0)::INTEGER END AS laps_of_split_data
FROM race_results AS r
LEFT JOIN $standing_lap_counts USING (season, competition, event, instance_of_event_in_competition, gender, round, race)
