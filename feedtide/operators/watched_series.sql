-- The series that each valid project watches.
SELECT project_id, sleep_seconds, feed,
    CASE feed WHEN 'followers' THEN owner_scope WHEN 'installs' THEN formula_scope ELSE repo_scope END
        AS scope
FROM (
    SELECT *,
        unnest(['stargazers', 'watchers', 'forks', 'issues', 'releases', 'followers', 'installs']) AS feed
    FROM ${watch_list_load} WHERE status = 'valid'
)
WHERE scope IS NOT NULL
