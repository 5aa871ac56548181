SELECT feed, scope, poll_id, page_count, max(landed_at) AS ready_at, sum(strlen(body))::BIGINT AS body_bytes
FROM (
    SELECT * FROM raw_pages
    WHERE http_status = 200 AND page BETWEEN 1 AND page_count
        AND json_type(try_cast(body AS JSON)) = if(feed = 'installs', 'OBJECT', 'ARRAY')
    QUALIFY row_number() OVER (PARTITION BY feed, scope, poll_id, page_count, page ORDER BY landed_at) = 1
)
GROUP BY feed, scope, poll_id, page_count HAVING count(*) = page_count
