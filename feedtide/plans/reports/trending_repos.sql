SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, scope))::INT AS place, scope,
    count(*) AS stars_7d
FROM ${new_members} JOIN polls USING (feed, scope, poll_id)
JOIN (SELECT DISTINCT polled_at::DATE AS day FROM polls WHERE ok AND feed = 'stargazers')
    ON polled_at::DATE BETWEEN day - 6 AND day
WHERE feed = 'stargazers'
GROUP BY day, scope
QUALIFY place <= 10
