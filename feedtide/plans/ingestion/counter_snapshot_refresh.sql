SELECT feed, scope, poll_id, metric, value, refreshed
FROM (
    SELECT *, false AS refreshed FROM ${install_readings}
    UNION ALL
    SELECT 'releases', scope, poll_id, asset_name, download_count, false FROM ${asset_totals}
    UNION ALL
    SELECT *, true FROM ${landed_counters}
) JOIN ${newest_polls} USING (feed, scope, poll_id, refreshed)
