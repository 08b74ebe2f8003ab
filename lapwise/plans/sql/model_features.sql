SELECT
    result_id,
    [
        coalesce(held, -1) FOR held IN [
            start_pos, lap_1_position, lap_2_position, lap_3_position, lap_4_position,
            lap_5_position, lap_6_position, lap_7_position, lap_8_position, lap_9_position
        ]
    ] AS series,
    place
FROM $combine_results_with_splits
WHERE season = '2018-2019' AND event = '1000m' AND gender = 'w' AND laps_of_split_data > 1 AND place IS NOT NULL
