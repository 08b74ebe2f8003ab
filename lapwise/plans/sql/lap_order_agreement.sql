WITH observations AS (
    SELECT struct_pack(c.event, c.gender, c.lap) AS subject, r.place_number AS x, c.lap_position AS y
    FROM $individual_results AS r
    JOIN $athlete_lap_cells AS c USING (result_id)
    WHERE r.place_number >= 1 AND c.lap_position IS NOT NULL
)
SELECT * EXCLUDE (distinct_x) FROM $local_grouped_rank_correlations
