SELECT feed, scope, poll_id, prev_poll_id, gap_micros,
    CASE WHEN prev_poll_id IS NOT NULL THEN (
        SELECT count(*) FROM polls f
        WHERE f.feed = p.feed AND f.scope = p.scope AND f.poll_id > p.prev_poll_id AND f.poll_id < p.poll_id
    ) END AS skipped,
    restarted
FROM (
    SELECT feed, scope, poll_id, lag(poll_id) OVER series AS prev_poll_id,
        epoch_us(polled_at) - epoch_us(lag(polled_at) OVER series) AS gap_micros,
        run_id <> lag(run_id) OVER series AS restarted
    FROM polls WHERE ok WINDOW series AS (PARTITION BY feed, scope ORDER BY poll_id)
) p
