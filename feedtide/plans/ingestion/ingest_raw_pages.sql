SELECT feed, scope, poll_id, status, pages, copies, if(status = 'complete', items, NULL) AS items, landed_at
FROM (
    SELECT feed, scope, poll_id, count(*) AS pages, max(landed_at) AS landed_at,
        sum(if(feed = 'installs', 1, json_array_length(document)))::BIGINT AS items,
        CASE
            WHEN list(page::BIGINT ORDER BY page) <> generate_series(1, max(page_count)) THEN 'missing_pages'
            WHEN bool_or(http_status IS DISTINCT FROM 200) THEN 'http_error'
            WHEN bool_or(document IS NULL) THEN 'bad_body'
            ELSE 'complete'
        END AS status
    FROM ${latest_copies} GROUP BY ALL
)
JOIN (SELECT feed, scope, poll_id, count(*) AS copies FROM raw_pages GROUP BY ALL)
    USING (feed, scope, poll_id)
