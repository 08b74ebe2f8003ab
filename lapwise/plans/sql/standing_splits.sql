-- The split lines that no earlier line of the same race and lap supersedes.
SELECT *
FROM race_splits AS s
WHERE NOT EXISTS (
    SELECT 1
    FROM race_splits AS e
    WHERE e.season = s.season AND e.competition = s.competition AND e.event = s.event
        AND e.instance_of_event_in_competition = s.instance_of_event_in_competition
        AND e.gender = s.gender AND e.round = s.round AND e.race = s.race
        AND e.lap = s.lap AND e.split_id < s.split_id
)
