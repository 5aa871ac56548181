-- The pairs that a live monitor compares.
SELECT *, lag(poll_id) OVER series AS prev_poll_id, lag(run_id) OVER series AS prev_run_id
FROM ${timely_polls}
WINDOW series AS (PARTITION BY feed, scope ORDER BY poll_id)
QUALIFY prev_poll_id IS NOT NULL
