-- The lap data set is built in full from all scrapes and from the latest ones, and the two are compared.
WITH latest_results AS (
    FROM race_results
    QUALIFY scraped_at = max(scraped_at) OVER (
        PARTITION BY season, competition, event, instance_of_event_in_competition, gender, round, race
    )
), latest_splits AS (
    FROM race_splits
    QUALIFY scraped_at = max(scraped_at) OVER (
        PARTITION BY season, competition, event, instance_of_event_in_competition, gender, round, race
    )
), unsettled AS (
    SELECT result_id, lap, struct_pack(laptime, lap_start_position, lap_end_position, position_change) AS earlier
    FROM $local_extract_laptimes
), settled AS (
    WITH race_results AS (FROM latest_results), race_splits AS (FROM latest_splits)
    SELECT result_id, lap, struct_pack(laptime, lap_start_position, lap_end_position, position_change) AS later
    FROM $local_extract_laptimes
)
SELECT
    result_id,
    lap,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    unnest(coalesce(later, earlier))
FROM unsettled
FULL JOIN settled USING (result_id, lap)
WHERE earlier IS DISTINCT FROM later
