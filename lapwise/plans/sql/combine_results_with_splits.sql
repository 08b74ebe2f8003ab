PIVOT (
    SELECT r.*, 'lap_' || lap AS lap, lap_position, laptime, elapsed_text
    FROM $result_lap_counts AS r
    LEFT JOIN $athlete_lap_cells USING (result_id)
)
ON lap IN (
    lap_1, lap_2, lap_3, lap_4, lap_5, lap_6, lap_7, lap_8, lap_9,
    lap_10, lap_11, lap_12, lap_13, lap_14, lap_15, lap_16, lap_17, lap_18,
    lap_19, lap_20, lap_21, lap_22, lap_23, lap_24, lap_25, lap_26, lap_27,
    lap_28, lap_29, lap_30, lap_31, lap_32, lap_33, lap_34, lap_35, lap_36,
    lap_37, lap_38, lap_39, lap_40, lap_41, lap_42, lap_43, lap_44, lap_45
)
USING any_value(lap_position) AS position, any_value(laptime) AS laptime, any_value(elapsed_text) AS elapsedtime
