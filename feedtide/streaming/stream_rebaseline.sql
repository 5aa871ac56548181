SELECT feed, scope, poll_id, subject, run_id, new_count, message
FROM ${all_alerts:same_run_pairs} JOIN polls USING (feed, scope, poll_id)
