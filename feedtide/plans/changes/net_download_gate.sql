SELECT scope, poll_id, count(delta) AS files, net_delta, net_delta > 0 AS is_open
FROM ${asset_deltas} WHERE net_delta IS NOT NULL GROUP BY scope, poll_id, net_delta
