WITH restarts AS MATERIALIZED (SELECT * FROM ${poll_pairs} WHERE restarted),
alerts AS MATERIALIZED ${all_alerts}
SELECT feed, scope, poll_id, gap_micros, count(new_count) AS lost_alerts,
    coalesce(sum(new_count), 0)::BIGINT AS lost_count
FROM restarts LEFT JOIN alerts USING (feed, scope, poll_id)
GROUP BY ALL
