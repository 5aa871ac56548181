WITH figures AS (
    SELECT feed, scope, value
    FROM (
        SELECT poll_id, total AS value FROM ${member_totals}
        UNION ALL
        SELECT poll_id, coalesce(sum(download_count), 0)::BIGINT
        FROM polls LEFT JOIN ${asset_totals} USING (poll_id) WHERE feed = 'releases' GROUP BY poll_id
        UNION ALL
        SELECT poll_id, value FROM ${install_readings} WHERE metric = 'installs_30d'
    ) JOIN ${latest_polls} USING (poll_id)
)
SELECT project_id,
    (SELECT value FROM figures WHERE feed = 'stargazers' AND scope = owner || '/' || repo) AS stargazers,
    (SELECT value FROM figures WHERE feed = 'watchers' AND scope = owner || '/' || repo) AS watchers,
    (SELECT value FROM figures WHERE feed = 'forks' AND scope = owner || '/' || repo) AS forks,
    (SELECT value FROM figures WHERE feed = 'issues' AND scope = owner || '/' || repo) AS issues,
    (SELECT value FROM figures WHERE feed = 'followers' AND scope = owner) AS followers,
    (SELECT value FROM figures WHERE feed = 'releases' AND scope = owner || '/' || repo) AS downloads,
    (SELECT value FROM figures WHERE feed = 'installs' AND scope = formula_name) AS installs_30d
FROM projects
