SELECT polled_at::DATE AS cohort_day, (day - polled_at::DATE)::INT AS age_days, count(*) AS observed,
    count(is_there) AS retained, count(is_there) / count(*) AS retention
FROM ${gained_stars}
JOIN (
    SELECT scope, polled_at::DATE AS day, max(poll_id) AS poll_id
    FROM polls WHERE ok AND feed = 'stargazers' GROUP BY ALL
) USING (scope)
LEFT JOIN (SELECT DISTINCT poll_id, member_key AS login, true AS is_there FROM ${snapshot_members})
    USING (poll_id, login)
WHERE day > polled_at::DATE
GROUP BY ALL
