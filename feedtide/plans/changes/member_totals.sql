SELECT *, total - lag(total) OVER (PARTITION BY feed, scope ORDER BY poll_id) AS total_change
FROM (
    SELECT feed, scope, poll_id, count(member_key) AS total, count(DISTINCT member_key) AS distinct_keys
    FROM polls LEFT JOIN ${snapshot_members} USING (feed, scope, poll_id)
    WHERE ok AND feed IN ('stargazers', 'watchers', 'followers', 'forks', 'issues')
    GROUP BY ALL
)
