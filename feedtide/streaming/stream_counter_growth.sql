SELECT feed, scope, subject, count(*) AS alerts, sum(new_count)::BIGINT AS growth, max(poll_id) AS last_poll_id
FROM ${all_alerts:live_pairs} WHERE feed IN ('releases', 'installs') GROUP BY ALL
