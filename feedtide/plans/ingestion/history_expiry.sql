WITH anchors AS (
    SELECT feed, scope, max(poll_id) AS anchor_poll_id FROM polls p
    WHERE ok AND NOT EXISTS (
        FROM polls r
        WHERE r.ok AND r.feed = p.feed AND r.scope = p.scope AND r.poll_id <= p.poll_id
            AND r.polled_at >= TIMESTAMP '2025-03-10'
    )
    GROUP BY feed, scope
),
entries AS (
    SELECT feed, scope, poll_id, true AS is_poll FROM polls
    UNION ALL SELECT feed, scope, poll_id, false FROM login_rows
    UNION ALL SELECT feed, scope, poll_id, false FROM fork_rows
    UNION ALL SELECT feed, scope, poll_id, false FROM issue_rows
    UNION ALL SELECT feed, scope, poll_id, false FROM release_rows
    UNION ALL SELECT feed, scope, poll_id, false FROM formula_rows
)
SELECT feed, scope, anchor_poll_id,
    count(*) FILTER (is_poll AND is_kept) AS polls_kept,
    count(*) FILTER (is_poll AND NOT is_kept) AS polls_dropped,
    count(*) FILTER (NOT is_poll AND is_kept) AS rows_kept,
    count(*) FILTER (NOT is_poll AND NOT is_kept) AS rows_dropped
FROM (
    SELECT *, coalesce(poll_id >= anchor_poll_id, true) AS is_kept
    FROM entries LEFT JOIN anchors USING (feed, scope)
)
GROUP BY feed, scope, anchor_poll_id
