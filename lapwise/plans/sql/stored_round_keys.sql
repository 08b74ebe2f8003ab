SELECT DISTINCT season, competition, event, instance_of_event_in_competition, gender, round FROM race_results
