SELECT * FROM ${snapshot_members}
WHERE poll_id IN (
    SELECT min(poll_id)
    FROM polls
    JOIN (SELECT feed, scope, arg_max(run_id, poll_id) AS run_id FROM polls WHERE ok GROUP BY ALL)
        USING (feed, scope, run_id)
    WHERE ok GROUP BY feed, scope
)
