WITH totals AS ${asset_totals}
SELECT *, coalesce(delta > 0 AND net_delta > 0, false) AS alerted
FROM (
    SELECT p.scope, p.poll_id, cur.asset_name, cur.download_count - prev.download_count AS delta,
        (sum(delta) OVER (PARTITION BY p.scope, p.poll_id))::BIGINT AS net_delta
    FROM ${pairs} p
    JOIN totals cur ON cur.scope = p.scope AND cur.poll_id = p.poll_id
    JOIN totals prev
        ON prev.scope = p.scope AND prev.poll_id = p.prev_poll_id AND prev.asset_name = cur.asset_name
    WHERE p.feed = 'releases'
)
