-- The stars that were first seen after their repository's baseline.
SELECT scope, member_key AS login, polled_at
FROM (
    SELECT member_key, min(poll_id) AS poll_id FROM ${snapshot_members}
    WHERE feed = 'stargazers' GROUP BY scope, member_key
) JOIN ${pairs} USING (poll_id)
