SELECT project_id, feed, scope, if(last_ok_at IS NULL, 'never_read', 'stale') AS status, last_ok_at, (
    SELECT count(*) FROM polls f
    WHERE NOT f.ok AND f.feed = w.feed AND f.scope = w.scope AND coalesce(f.polled_at > last_ok_at, true)
) AS failed_since
FROM ${watched_series} w
LEFT JOIN (SELECT feed, scope, max(polled_at) AS last_ok_at FROM polls WHERE ok GROUP BY ALL)
    USING (feed, scope)
WHERE last_ok_at IS NULL
    OR epoch_us((SELECT max(polled_at) FROM polls)) - epoch_us(last_ok_at) > sleep_seconds::HUGEINT * 2000000
