SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    kind,
    count(*) AS fetches,
    count(*) FILTER (http_status IS DISTINCT FROM 200 OR html IS NULL) AS failures,
    coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM site_pages
GROUP BY ALL
