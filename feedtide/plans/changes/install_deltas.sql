WITH readings AS ${install_readings}
SELECT *,
    CASE WHEN delta_30d IS NOT NULL AND delta_90d IS NOT NULL AND delta_365d IS NOT NULL
        THEN greatest(delta_30d, delta_90d, delta_365d) END AS largest,
    CASE WHEN largest IS NULL THEN 'malformed' WHEN largest > 0 THEN 'growth' ELSE 'quiet' END AS outcome
FROM (
    SELECT p.scope, p.poll_id,
        max(cur.value - prev.value) FILTER (cur.metric = 'installs_30d') AS delta_30d,
        max(cur.value - prev.value) FILTER (cur.metric = 'installs_90d') AS delta_90d,
        max(cur.value - prev.value) FILTER (cur.metric = 'installs_365d') AS delta_365d
    FROM ${pairs} p
    JOIN readings cur ON cur.scope = p.scope AND cur.poll_id = p.poll_id
    JOIN readings prev ON prev.scope = p.scope AND prev.poll_id = p.prev_poll_id AND prev.metric = cur.metric
    WHERE p.feed = 'installs'
    GROUP BY ALL
)
