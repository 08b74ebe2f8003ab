-- Each state is worked out in full. Its number goes into the ids, names and competitions, to keep the two apart.
WITH batches (after_batch, ends_at) AS (
    VALUES (2, TIMESTAMP '2021-06-01'), (3, TIMESTAMP 'infinity')
), results_so_far AS (
    SELECT r.* REPLACE (
        result_id::HUGEINT * 4 + after_batch AS result_id,
        after_batch || competition AS competition,
        after_batch || name AS name
    )
    FROM race_results AS r
    JOIN batches ON scraped_at < ends_at
), splits_so_far AS (
    SELECT s.* REPLACE (after_batch || competition AS competition)
    FROM race_splits AS s
    JOIN batches ON scraped_at < ends_at
), valid_results AS (
    WITH race_results AS (FROM results_so_far) FROM $local_upsert_latest_scrapes
), answers AS (
    WITH race_results AS (
        FROM valid_results
    ), race_splits AS (
        FROM splits_so_far
        QUALIFY scraped_at = max(scraped_at) OVER (
            PARTITION BY season, competition, event, instance_of_event_in_competition, gender, round, race
        )
    ), profile_requests AS (
        SELECT DISTINCT 0 AS request_id, 'full' AS dataset, name, 'All' AS event, 1 AS start_pos, 1 AS position_change
        FROM valid_results
    )
    FROM $local_answer_profile_requests
)
SELECT name[1]::INTEGER AS after_batch, name[2:] AS name, metric, bin, bin_start, bin_end, value FROM answers
