WITH logins AS (
    SELECT * FROM login_rows JOIN polls USING (feed, scope, poll_id)
    WHERE ok AND login IS NOT NULL AND feed IN ('stargazers', 'watchers', 'followers')
)
SELECT feed, scope, count(*) AS new_rows,
    count(*) FILTER (is_renamed) AS renamed,
    count(*) FILTER (NOT is_renamed AND was_seen) AS returned,
    count(*) FILTER (NOT is_renamed AND NOT was_seen) AS first_time
FROM (
    SELECT l.feed, l.scope,
        EXISTS (FROM logins o WHERE o.poll_id = p.prev_poll_id AND o.user_id = l.user_id) AS is_renamed,
        EXISTS (
            FROM logins o
            WHERE o.feed = l.feed AND o.scope = l.scope AND o.login = l.login AND o.poll_id < l.poll_id
        ) AS was_seen
    FROM logins l JOIN ${pairs} p ON l.poll_id = p.poll_id
    WHERE NOT EXISTS (FROM logins o WHERE o.poll_id = p.prev_poll_id AND o.login = l.login)
)
GROUP BY ALL
