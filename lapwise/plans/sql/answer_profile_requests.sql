WITH selections AS (
    SELECT name, event, start_pos, position_change, count(*) AS requests
    FROM $resolve_profile_requests
    WHERE found
    GROUP BY ALL
), figures AS (
    FROM $athlete_profile UNPIVOT INCLUDE NULLS (
        value FOR metric IN (half_lap_mean, fastest_leading, fastest_following, leading_pace, pace_instigation)
    )
)
SELECT s.*, metric, 0 AS bin, NULL::DOUBLE AS bin_start, NULL::DOUBLE AS bin_end, value
FROM selections AS s JOIN figures USING (name)
UNION ALL
SELECT s.*, 'half_lap_500m_hist', bin, bin_start, bin_end, n
FROM selections AS s JOIN $half_lap_500m_hist USING (name)
UNION ALL
SELECT s.*, 'start_performance_500m', bin, bin_start, bin_end, n
FROM selections AS s JOIN $start_performance_500m USING (name, start_pos)
UNION ALL
SELECT s.*, 'likely_lap_to_pass', bin, bin_start, bin_end, n
FROM selections AS s JOIN $likely_lap_to_pass USING (name, event, position_change)
UNION ALL
SELECT s.*, 'advancing_place_hist', bin, bin_start, bin_end, n
FROM selections AS s JOIN $advancing_place_hist USING (name, event)
UNION ALL
SELECT s.*, 'first_lap_position_hist', bin, bin_start, bin_end, probability
FROM selections AS s JOIN $first_lap_position_hist USING (name, event)
