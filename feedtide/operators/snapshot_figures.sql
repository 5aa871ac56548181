-- The figures of every snapshot: a member total, or its counters.
SELECT feed, scope, poll_id, 'total' AS metric, total AS value FROM ${member_totals}
UNION ALL
SELECT 'releases', scope, poll_id, asset_name, download_count FROM ${asset_totals}
UNION ALL
SELECT * FROM ${install_readings}
