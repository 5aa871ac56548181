SELECT 'releases' AS feed, scope, poll_id, asset_name AS subject, delta AS new_count
FROM ${asset_deltas} WHERE delta > 0
UNION ALL
SELECT 'installs', scope, poll_id, '', largest FROM ${install_deltas} WHERE largest > 0
