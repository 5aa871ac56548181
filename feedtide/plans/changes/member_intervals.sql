SELECT feed, scope, member_key, min(poll_id) AS from_poll_id,
    first(polled_at ORDER BY poll_id) AS valid_from, last(next_at ORDER BY poll_id) AS valid_to,
    count(*) AS polls_seen
FROM (
    SELECT *, seq - row_number() OVER (PARTITION BY feed, scope, member_key ORDER BY seq) AS stay
    FROM (SELECT DISTINCT poll_id, member_key FROM ${snapshot_members})
    JOIN (
        SELECT *, row_number() OVER series AS seq, lead(polled_at) OVER series AS next_at
        FROM polls WHERE ok WINDOW series AS (PARTITION BY feed, scope ORDER BY poll_id)
    ) USING (poll_id)
)
GROUP BY feed, scope, member_key, stay
