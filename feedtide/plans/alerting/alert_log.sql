SELECT feed, scope, poll_id, subject, polled_at AS logged_at, 'INFO' AS level,
    replace(message, chr(10), ' ') AS line,
    (SELECT count(DISTINCT channel) FROM ${live_routes} r WHERE r.scope = a.scope)::INT AS channels
FROM ${all_alerts} a
