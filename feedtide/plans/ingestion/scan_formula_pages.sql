SELECT scope, poll_id, counts[1] AS installs_30d, counts[2] AS installs_90d, counts[3] AS installs_365d
FROM (
    SELECT scope, poll_id, [
        CASE WHEN regexp_full_match(raw, ' *[+-]?[0-9]+ *') THEN try_cast(raw AS BIGINT) END
        FOR raw IN [
            document ->> ('/analytics/install/' || period || '/' || pointer)
            FOR period IN ['30d', '90d', '365d']
        ]
    ] AS counts
    FROM (SELECT *, replace(replace(scope, '~', '~0'), '/', '~1') AS pointer FROM ${complete_pages})
    WHERE feed = 'installs' AND page = 1
)
