WITH parts AS (
    SELECT
        result_id,
        results,
        regexp_extract(results, '^(-?[0-9]+) days?, ([0-9]+):([0-9]+):([0-9]+(?:\.[0-9]+)?)', ['d', 'h', 'm', 's']) AS p
    FROM race_results
), seconds AS (
    SELECT
        *,
        CASE WHEN contains(results, '.') AND p.d != ''
            THEN try(86400 * p.d::BIGINT + 3600 * p.h::BIGINT + 60 * p.m::BIGINT + p.s::DECIMAL(24, 12))
        END AS exact
    FROM parts
)
SELECT
    result_id,
    results,
    exact::DOUBLE AS duration_seconds,
    coalesce(round_even(exact, 3)::DECIMAL(24, 3)::VARCHAR, results) AS tidy_text
FROM seconds
