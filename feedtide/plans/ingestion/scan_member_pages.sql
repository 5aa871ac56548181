SELECT feed, scope, poll_id, page, item_no, if(feed = 'issues', item ->> '$.id', actor) AS member_key, actor
FROM (
    SELECT *,
        item ->> CASE feed WHEN 'forks' THEN '$.owner.login' WHEN 'issues' THEN '$.user.login'
            ELSE '$.login' END AS actor
    FROM ${page_elements}
    WHERE feed IN ('stargazers', 'watchers', 'followers', 'forks', 'issues')
)
WHERE member_key IS NOT NULL
