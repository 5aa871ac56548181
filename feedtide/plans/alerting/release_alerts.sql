SELECT scope, poll_id, asset_name, delta AS new_count,
    '📦 ' || delta || ' new GitHub release download' || if(delta = 1, '', 's') || ' for ' || asset_name
        AS message
FROM ${asset_deltas} WHERE alerted
