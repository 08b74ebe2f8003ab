-- Every text that stands for a number somewhere in the two stores, with its value.
SELECT text, number, CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END AS whole
FROM (
    SELECT text, try_cast(trim(text, ' ') AS DOUBLE) AS number
    FROM (
        SELECT unnest([place, results]) AS text FROM race_results
        UNION
        SELECT unnest([*COLUMNS('^start_pos_')]) FROM race_splits
    )
    WHERE regexp_full_match(trim(text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
WHERE isfinite(number)
