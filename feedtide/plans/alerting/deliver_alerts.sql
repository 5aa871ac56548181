SELECT feed, scope, poll_id, subject, channel,
    count(*) FILTER (starts_with(url, 'https://hooks.')) AS delivered,
    count(*) FILTER (starts_with(url, 'https://gone.')) AS refused,
    count(*) - delivered - refused AS errored
FROM ${all_alerts} JOIN ${live_routes} USING (scope)
GROUP BY feed, scope, poll_id, subject, channel
