SELECT feed, scope, poll_id, subject,
    CASE WHEN live.message IS NULL THEN 'insert' WHEN whole.message IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    live.new_count AS old_count, whole.new_count, whole.message
FROM ${all_alerts:live_pairs} live FULL JOIN ${all_alerts} whole USING (feed, scope, poll_id, subject)
WHERE live.message IS DISTINCT FROM whole.message
