WITH RECURSIVE known_as AS (
    SELECT DISTINCT name, athlete_id FROM race_results WHERE name IS NOT NULL
), reach AS (
    SELECT name, name AS other FROM known_as
    UNION
    SELECT reach.name, b.name
    FROM reach
    JOIN known_as AS a ON a.name = reach.other
    JOIN known_as AS b ON b.athlete_id = a.athlete_id
)
SELECT
    reach.name,
    min(other) AS group_name,
    count(DISTINCT other) AS group_names,
    count(DISTINCT athlete_id) AS group_ids
FROM reach
JOIN known_as ON known_as.name = reach.other
GROUP BY reach.name
