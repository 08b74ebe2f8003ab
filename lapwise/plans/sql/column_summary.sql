-- The summary of any table, given as the view "profiled". Values are told apart by their text, so zero has one sign.
WITH cells AS (
    SELECT
        column_name,
        CASE
            WHEN cell.type LIKE '%]' THEN 'list'
            WHEN cell.type LIKE 'TIMESTAMP%' THEN 'timestamp'
            WHEN cell.type = 'VARCHAR' THEN 'text'
            WHEN regexp_full_match(cell.type, '.*INT|INTEGER|FLOAT|DOUBLE|DECIMAL.*') THEN 'number'
            ELSE 'other'
        END AS kind,
        CASE WHEN kind != 'number' OR cell.text NOT LIKE '%nan' THEN cell.text END AS text,
        CASE kind
            WHEN 'list' THEN len(text::VARCHAR[])
            WHEN 'timestamp' THEN epoch_us(text::TIMESTAMP) / 1e6
            WHEN 'text' THEN length(text)
            WHEN 'number' THEN CASE WHEN isfinite(text::DOUBLE) THEN text::DOUBLE END
        END AS measure
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM profiled)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    kind,
    count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profiled)) AS duplicate_rows,
    count(*) - count(text) AS missing,
    count(DISTINCT text) AS distinct_values,
    min(measure) AS min_value,
    max(measure) AS max_value,
    avg(measure) AS mean,
    quantile_cont(measure, 0.5) AS median,
    stddev_samp(measure) AS stddev
FROM cells
GROUP BY column_name, kind
