-- The latest copy of every landed page, with its body as JSON if that is of the feed's shape.
SELECT *,
    CASE WHEN json_type(try_cast(body AS JSON)) = if(feed = 'installs', 'OBJECT', 'ARRAY')
        THEN try_cast(body AS JSON) END AS document
FROM raw_pages
QUALIFY row_number() OVER (PARTITION BY feed, scope, poll_id, page ORDER BY landed_at DESC) = 1
