-- The keyed rows of all membership snapshots.
SELECT feed, scope, poll_id, member_key, actor
FROM (
    SELECT feed, scope, poll_id, login AS member_key, login AS actor
    FROM login_rows WHERE feed IN ('stargazers', 'watchers', 'followers')
    UNION ALL
    SELECT feed, scope, poll_id, try_cast(owner_json AS JSON) ->> '$.login' AS member_key, member_key
    FROM fork_rows WHERE feed = 'forks'
    UNION ALL
    SELECT feed, scope, poll_id, issue_id::VARCHAR, try_cast(user_json AS JSON) ->> '$.login'
    FROM issue_rows WHERE feed = 'issues'
) JOIN polls USING (feed, scope, poll_id)
WHERE ok AND member_key IS NOT NULL
