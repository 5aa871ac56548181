SELECT feed, scope, poll_id, member_key, min(actor) AS actor, count(*) AS copies
FROM ${snapshot_members}
WHERE poll_id IN (
    SELECT max(poll_id) FROM polls WHERE ok AND landed_at < '2025-03-10' GROUP BY feed, scope
)
GROUP BY ALL
