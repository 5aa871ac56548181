SELECT level, feed, if(level = 'feed', '', split_part(a.scope, '/', 1)) AS owner,
    if(level = 'scope', a.scope, '') AS scope, count(*) AS alerts, sum(new_count)::BIGINT AS new_sum,
    count(DISTINCT polled_at::DATE) AS active_days
FROM (SELECT *, unnest(['scope', 'owner', 'feed']) AS level FROM ${all_alerts}) a
GROUP BY 1, 2, 3, 4
