SELECT season, competition, event, instance_of_event_in_competition, gender, round, race, count(*) AS laps
FROM $standing_splits
GROUP BY ALL
