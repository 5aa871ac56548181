-- The events of a history that holds each watched series' latest stored poll and its accepted ones.
WITH watched AS (SELECT DISTINCT feed, scope FROM ${watched_series}),
stored AS (SELECT feed, scope, poll_id FROM ${latest_polls} SEMI JOIN watched USING (feed, scope)),
ready AS (
    SELECT * FROM ${stream_page_assembly} SEMI JOIN watched USING (feed, scope)
    QUALIFY row_number() OVER (PARTITION BY feed, scope, poll_id ORDER BY ready_at, page_count) = 1
),
fresh AS (
    SELECT * FROM ready r
    WHERE NOT EXISTS (FROM stored s WHERE (s.feed, s.scope) = (r.feed, r.scope) AND s.poll_id >= r.poll_id)
        AND NOT EXISTS (
            FROM ready o
            WHERE (o.feed, o.scope) = (r.feed, r.scope) AND o.poll_id >= r.poll_id AND o.ready_at < r.ready_at
        )
),
bodies AS (
    SELECT feed, scope, poll_id, page, try_cast(body AS JSON) AS document
    FROM raw_pages SEMI JOIN fresh USING (feed, scope, poll_id, page_count)
    WHERE http_status = 200 AND page BETWEEN 1 AND page_count
        AND json_type(try_cast(body AS JSON)) = if(feed = 'installs', 'OBJECT', 'ARRAY')
    QUALIFY row_number() OVER (PARTITION BY feed, scope, poll_id, page ORDER BY landed_at) = 1
),
items AS (SELECT feed, scope, poll_id, unnest(json_extract(document, '$[*]')) AS item FROM bodies),
all_polls AS (
    SELECT *, true AS ok, NULL::TIMESTAMP AS polled_at
    FROM (FROM stored UNION ALL SELECT feed, scope, poll_id FROM fresh)
),
all_logins AS (
    SELECT * FROM login_rows SEMI JOIN stored USING (feed, scope, poll_id)
    UNION ALL BY NAME SELECT feed, scope, poll_id, item ->> '$.login' AS login FROM items
),
all_forks AS (
    SELECT * FROM fork_rows SEMI JOIN stored USING (feed, scope, poll_id)
    UNION ALL BY NAME SELECT feed, scope, poll_id, (item -> '$.owner')::VARCHAR AS owner_json FROM items
),
all_issues AS (
    SELECT * FROM issue_rows SEMI JOIN stored USING (feed, scope, poll_id)
    UNION ALL BY NAME
    SELECT feed, scope, poll_id, try_cast(item ->> '$.id' AS BIGINT) AS issue_id,
        (item -> '$.user')::VARCHAR AS user_json
    FROM items
),
all_releases AS (
    SELECT * FROM release_rows SEMI JOIN stored USING (feed, scope, poll_id)
    UNION ALL BY NAME SELECT feed, scope, poll_id, (item -> '$.assets')::VARCHAR AS assets_json FROM items
),
all_formulas AS (
    SELECT * FROM formula_rows SEMI JOIN stored USING (feed, scope, poll_id)
    UNION ALL BY NAME
    SELECT feed, scope, poll_id, (document -> '$.analytics')::VARCHAR AS analytics_json FROM bodies WHERE page = 1
),
posts AS (
    SELECT scope, count(*) FILTER (starts_with(url, 'https://hooks.')) AS delivered, count(*) - delivered AS failed
    FROM ${live_routes} GROUP BY scope
)
SELECT feed, scope, poll_id, event, subject, value::BIGINT AS value, line,
    coalesce(delivered, 0) AS delivered, coalesce(failed, 0) AS failed
FROM (
    WITH polls AS (FROM all_polls), login_rows AS (FROM all_logins), fork_rows AS (FROM all_forks),
        issue_rows AS (FROM all_issues), release_rows AS (FROM all_releases),
        formula_rows AS (FROM all_formulas)
    SELECT feed, scope, poll_id, 'opening' AS event, metric AS subject, value
    FROM ${snapshot_figures}
    SEMI JOIN (SELECT feed, scope, min(poll_id) AS poll_id FROM polls GROUP BY ALL) USING (feed, scope, poll_id)
    UNION ALL BY NAME
    SELECT feed, scope, poll_id, 'alert' AS event, subject, new_count AS value,
        replace(message, chr(10), ' ') AS line, delivered, failed
    FROM ${all_alerts} LEFT JOIN posts USING (scope)
    UNION ALL BY NAME
    SELECT 'installs' AS feed, scope, poll_id, 'malformed' AS event, '' AS subject
    FROM ${install_deltas} WHERE outcome = 'malformed'
)
