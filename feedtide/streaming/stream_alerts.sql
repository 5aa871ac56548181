SELECT feed, scope, poll_id, subject, new_count, total, message,
    (SELECT count(DISTINCT channel) FROM ${live_routes} r WHERE r.scope = a.scope)::INT AS channels
FROM ${all_alerts:live_pairs} a
