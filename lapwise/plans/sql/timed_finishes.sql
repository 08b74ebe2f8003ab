-- The placed results, with their finish time in seconds.
SELECT *
FROM (
    SELECT
        r.*,
        p.whole AS place_number,
        CASE
            WHEN regexp_full_match(r.results, '[0-9]+:[0-9]+(\.[0-9]+)?')
                THEN try(60 * split_part(r.results, ':', 1)::DOUBLE + split_part(r.results, ':', 2)::DOUBLE)
            ELSE coalesce(n.number, d.duration_seconds)
        END AS finish_time
    FROM race_results AS r
    JOIN $numbers AS p ON p.text = r.place
    JOIN $parse_durations AS d USING (result_id)
    LEFT JOIN $numbers AS n ON n.text = r.results
)
WHERE place_number >= 1 AND finish_time > 0
