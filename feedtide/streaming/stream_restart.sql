SELECT * REPLACE (coalesce(alerts, 0) AS alerts, coalesce(new_sum, 0) AS new_sum)
FROM (
    SELECT feed, scope, count(*) FILTER (is_timely) AS accepted, count(*) FILTER (ok AND NOT is_timely) AS late,
        count(*) FILTER (NOT ok) AS failed, max(poll_id) FILTER (is_timely) AS cursor_poll_id
    FROM (SELECT *, poll_id IN (SELECT poll_id FROM ${timely_polls}) AS is_timely FROM polls)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT feed, scope, count(*) AS alerts, sum(new_count)::BIGINT AS new_sum
    FROM ${all_alerts:live_pairs} GROUP BY ALL
) USING (feed, scope)
