SELECT feed, scope, poll_id, reason, count(*) AS n
FROM (
    SELECT feed, scope, poll_id, if(ok IS NULL, 'no_manifest', 'failed_poll') AS reason
    FROM (
        SELECT feed, scope, poll_id FROM login_rows
        UNION ALL SELECT feed, scope, poll_id FROM fork_rows
        UNION ALL SELECT feed, scope, poll_id FROM issue_rows
        UNION ALL SELECT feed, scope, poll_id FROM release_rows
        UNION ALL SELECT feed, scope, poll_id FROM formula_rows
    ) LEFT JOIN polls USING (feed, scope, poll_id)
    WHERE ok IS NOT true
    UNION ALL
    SELECT feed, scope, poll_id, reason
    FROM (
        SELECT feed, scope, poll_id, 'null_key' AS reason FROM login_rows
        WHERE feed IN ('stargazers', 'watchers', 'followers') AND login IS NULL
        UNION ALL
        SELECT feed, scope, poll_id, 'null_key' FROM fork_rows
        WHERE feed = 'forks' AND (try_cast(owner_json AS JSON) ->> '$.login') IS NULL
        UNION ALL
        SELECT feed, scope, poll_id, 'null_key' FROM issue_rows WHERE feed = 'issues' AND issue_id IS NULL
        UNION ALL
        SELECT feed, scope, poll_id, 'bad_release' FROM release_rows
        WHERE feed = 'releases' AND json_type(try_cast(assets_json AS JSON)) IS DISTINCT FROM 'ARRAY'
        UNION ALL
        SELECT feed, scope, poll_id, 'bad_asset' FROM ${asset_elements}
        WHERE feed = 'releases' AND (url IS NULL OR download_count IS NULL)
        UNION ALL
        SELECT 'installs', scope, poll_id, 'null_difference' FROM ${install_deltas} WHERE largest IS NULL
    ) JOIN polls USING (feed, scope, poll_id)
    WHERE ok
)
GROUP BY ALL
