-- The distinct logins in the latest snapshot of each series.
SELECT DISTINCT feed, scope, login
FROM login_rows JOIN ${latest_polls} USING (feed, scope, poll_id)
WHERE login IS NOT NULL
