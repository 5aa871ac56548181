SELECT project_id,
    CASE
        WHEN log_level NOT IN ('CRITICAL', 'FATAL', 'ERROR', 'WARNING', 'WARN', 'INFO', 'DEBUG', 'NOTSET')
            THEN 'bad_log_level'
        WHEN repo_scope IS NULL THEN 'no_repository'
        WHEN sleep_seconds IS NULL OR sleep_seconds < 0 THEN 'bad_interval'
        ELSE 'valid'
    END AS status,
    * EXCLUDE (project_id)
FROM (
    SELECT project_id, coalesce(upper(log_level), 'INFO') AS log_level,
        CASE WHEN regexp_full_match(sleep_interval, ' *[+-]?[0-9]+ *')
            THEN try_cast(sleep_interval AS BIGINT) END AS sleep_seconds,
        nullif(owner, '') || '/' || nullif(repo, '') AS repo_scope,
        nullif(owner, '') AS owner_scope,
        nullif(formula_name, '') AS formula_scope
    FROM projects
)
