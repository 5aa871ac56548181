WITH members AS MATERIALIZED ${snapshot_members}, compared AS MATERIALIZED ${pairs}
SELECT p.feed, p.scope, p.poll_id, member_key FROM members m JOIN compared p ON m.poll_id = p.prev_poll_id
EXCEPT
SELECT feed, scope, poll_id, member_key FROM members
