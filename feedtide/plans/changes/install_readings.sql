-- Three rows for every successful install poll, one per period.
SELECT feed, scope, poll_id, 'installs_' || period AS metric,
    CASE WHEN regexp_full_match(raw, ' *[+-]?[0-9]+ *') THEN try_cast(raw AS BIGINT) END AS value
FROM (
    SELECT DISTINCT feed, scope, poll_id, period,
        try_cast(analytics_json AS JSON)
            ->> ('/install/' || period || '/' || replace(replace(scope, '~', '~0'), '/', '~1')) AS raw
    FROM (SELECT *, unnest(['30d', '90d', '365d']) AS period FROM polls WHERE ok AND feed = 'installs')
    LEFT JOIN formula_rows USING (feed, scope, poll_id)
)
