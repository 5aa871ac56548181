WITH files AS (
    SELECT poll_id, release_id, url, max(download_count) AS reading
    FROM ${asset_elements} JOIN polls USING (feed, scope, poll_id)
    WHERE ok AND feed = 'releases' GROUP BY ALL
)
SELECT scope, release_id, tag_name, gained, gained / sum(gained) OVER (PARTITION BY scope) AS share
FROM (
    SELECT scope, cur.release_id, sum(cur.reading - prev.reading)::BIGINT AS gained
    FROM ${pairs} p
    JOIN files cur ON cur.poll_id = p.poll_id
    JOIN files prev ON prev.poll_id = p.prev_poll_id AND prev.release_id = cur.release_id AND prev.url = cur.url
    WHERE cur.reading > prev.reading GROUP BY ALL
)
JOIN (
    SELECT scope, release_id, max(tag_name) AS tag_name
    FROM release_rows JOIN polls USING (feed, scope, poll_id) WHERE ok AND feed = 'releases' GROUP BY ALL
) USING (scope, release_id)
