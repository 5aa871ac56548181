-- Each successful poll that has one before it.
SELECT *, lag(poll_id) OVER (PARTITION BY feed, scope ORDER BY poll_id) AS prev_poll_id
FROM polls WHERE ok
QUALIFY prev_poll_id IS NOT NULL
