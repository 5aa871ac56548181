-- Every star, and whether it was seen before the cut.
SELECT member_key AS login, scope, min(polled_at) < '2025-03-10' AS is_known
FROM ${snapshot_members} JOIN polls USING (feed, scope, poll_id)
WHERE feed = 'stargazers' GROUP BY member_key, scope
