WITH firsts AS (
    SELECT feed, scope, actor, min(polled_at) AS seen_at
    FROM ${snapshot_members} JOIN polls USING (feed, scope, poll_id)
    GROUP BY feed, scope, member_key, actor
)
SELECT r.scope, count(DISTINCT s.actor) AS starred, count(DISTINCT f.actor) AS forked,
    count(DISTINCT i.actor) AS raised
FROM (SELECT DISTINCT scope FROM polls WHERE ok AND feed = 'stargazers') r
LEFT JOIN firsts s ON s.feed = 'stargazers' AND s.scope = r.scope
LEFT JOIN firsts f ON f.feed = 'forks' AND f.scope = s.scope AND f.actor = s.actor AND f.seen_at >= s.seen_at
LEFT JOIN firsts i ON i.feed = 'issues' AND i.scope = f.scope AND i.actor = f.actor AND i.seen_at >= f.seen_at
GROUP BY r.scope
