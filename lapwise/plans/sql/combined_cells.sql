-- Every cell of the combined table, nulls included, as text and, in numeric columns, as a number.
SELECT
    *,
    regexp_full_match(
        column_name, 'instance_of_event_in_competition|race|start_pos|laps_of_split_data|lap_.*_(position|laptime)'
    ) AS is_numeric,
    CASE WHEN is_numeric THEN text::DOUBLE END AS number
FROM (SELECT result_id, COLUMNS(* EXCLUDE (result_id))::VARCHAR FROM $combine_results_with_splits)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (result_id))))
