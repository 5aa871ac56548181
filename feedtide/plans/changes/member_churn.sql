WITH sets AS MATERIALIZED (
    SELECT poll_id, list(DISTINCT member_key) AS members FROM ${snapshot_members} GROUP BY poll_id
)
SELECT feed, scope, poll_id, len(this) - stayed AS joined, len(previous) - stayed AS departed, stayed,
    departed / nullif(len(previous), 0) AS churn_rate
FROM (
    SELECT feed, scope, p.poll_id, coalesce(cur.members, []) AS this, coalesce(prev.members, []) AS previous,
        len(list_intersect(this, previous)) AS stayed
    FROM ${pairs} p
    LEFT JOIN sets cur ON cur.poll_id = p.poll_id
    LEFT JOIN sets prev ON prev.poll_id = p.prev_poll_id
    WHERE feed IN ('stargazers', 'watchers', 'followers', 'forks', 'issues')
)
