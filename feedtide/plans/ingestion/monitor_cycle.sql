-- The alerts that the new landed polls would raise if they were added to the stored tables.
WITH fresh AS (
    SELECT feed, scope, landed.poll_id, true AS ok
    FROM ${ingest_raw_pages} landed LEFT JOIN ${latest_polls} state USING (feed, scope)
    WHERE status = 'complete' AND (state.poll_id IS NULL OR landed.poll_id > state.poll_id)
),
items AS (SELECT * FROM ${page_elements} SEMI JOIN fresh USING (feed, scope, poll_id)),
all_polls AS (SELECT * FROM polls WHERE ok UNION ALL BY NAME SELECT * FROM fresh),
all_logins AS (
    SELECT * FROM login_rows ANTI JOIN fresh USING (feed, scope, poll_id)
    UNION ALL BY NAME SELECT feed, scope, poll_id, item ->> '$.login' AS login FROM items
),
all_forks AS (
    SELECT * FROM fork_rows ANTI JOIN fresh USING (feed, scope, poll_id)
    UNION ALL BY NAME SELECT feed, scope, poll_id, (item -> '$.owner')::VARCHAR AS owner_json FROM items
),
all_issues AS (
    SELECT * FROM issue_rows ANTI JOIN fresh USING (feed, scope, poll_id)
    UNION ALL BY NAME
    SELECT feed, scope, poll_id, try_cast(item ->> '$.id' AS BIGINT) AS issue_id,
        (item -> '$.user')::VARCHAR AS user_json
    FROM items
),
all_releases AS (
    SELECT * FROM release_rows ANTI JOIN fresh USING (feed, scope, poll_id)
    UNION ALL BY NAME SELECT feed, scope, poll_id, (item -> '$.assets')::VARCHAR AS assets_json FROM items
),
all_formulas AS (
    SELECT * FROM formula_rows ANTI JOIN fresh USING (feed, scope, poll_id)
    UNION ALL BY NAME
    SELECT feed, scope, poll_id, (document -> '$.analytics')::VARCHAR AS analytics_json
    FROM ${complete_pages} SEMI JOIN fresh USING (feed, scope, poll_id) WHERE page = 1
)
SELECT feed, scope, poll_id, subject, new_count, total, message
FROM (
    WITH polls AS (FROM all_polls), login_rows AS (FROM all_logins), fork_rows AS (FROM all_forks),
        issue_rows AS (FROM all_issues), release_rows AS (FROM all_releases),
        formula_rows AS (FROM all_formulas)
    SELECT * FROM ${all_alerts}
) SEMI JOIN fresh USING (feed, scope, poll_id)
