SELECT scope, poll_id, largest AS new_count,
    '🍺 ' || largest || ' new homebrew download' || if(largest = 1, '', 's') || ' for ' || scope AS message
FROM ${install_deltas} WHERE outcome = 'growth'
