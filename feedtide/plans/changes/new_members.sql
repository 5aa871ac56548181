WITH members AS MATERIALIZED ${snapshot_members}, compared AS MATERIALIZED ${pairs}
SELECT feed, scope, poll_id, prev_poll_id, member_key, actor
FROM members JOIN compared USING (feed, scope, poll_id)
ANTI JOIN (SELECT feed, scope, poll_id AS prev_poll_id, member_key FROM members)
    USING (feed, scope, prev_poll_id, member_key)
