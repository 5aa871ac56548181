SELECT project_id, feed, scope, coalesce(ok_polls, 0) AS ok_polls, coalesce(alerts, 0) AS alerts,
    coalesce(new_sum, 0)::BIGINT AS new_sum, last_message
FROM ${watched_series}
LEFT JOIN (SELECT feed, scope, count(*) AS ok_polls FROM polls WHERE ok GROUP BY ALL) USING (feed, scope)
LEFT JOIN (
    SELECT feed, scope, count(*) AS alerts, sum(new_count) AS new_sum,
        last(message ORDER BY poll_id, subject) AS last_message
    FROM ${all_alerts} GROUP BY ALL
) USING (feed, scope)
