-- The counters of all complete landed polls.
SELECT 'releases' AS feed, scope, poll_id, asset_name AS metric, sum(download_count)::BIGINT AS value
FROM ${scan_release_pages} WHERE asset_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'installs', scope, poll_id, unnest(['installs_30d', 'installs_90d', 'installs_365d']),
    unnest([installs_30d, installs_90d, installs_365d])
FROM ${scan_formula_pages}
