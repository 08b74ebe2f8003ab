-- The values of the five athlete charts, in millionths so that all arithmetic on them is exact.
SELECT name, chart, event, subgroup, (value * 1e6)::BIGINT AS micros
FROM (
    SELECT name, 'first_lap' AS chart, event, 0 AS subgroup, lap_1_position::DOUBLE AS value FROM $individual_results
    UNION ALL
    SELECT name, 'start_time', event, 0, lap_1_laptime
    FROM $individual_results
    WHERE event = '500m' AND lap_1_laptime < 9
    UNION ALL
    SELECT name, 'start_lane', event, start_pos, lap_1_position FROM $individual_results WHERE event = '500m'
    UNION ALL
    SELECT name, 'advancing', event, 0, place_number FROM $individual_results WHERE qual IN ('Q', 'q', 'QA', 'qA')
    UNION ALL
    SELECT name, 'pass_lap', event, position_change, lap FROM $extract_laptimes WHERE position_change IS NOT NULL
)
WHERE name IS NOT NULL AND value IS NOT NULL
