-- Every element of every stored asset array.
SELECT feed, scope, poll_id, release_id,
    asset ->> '$.browser_download_url' AS url,
    asset -> '$.download_count' AS raw_count,
    CASE WHEN regexp_full_match(raw_count ->> '$', ' *[+-]?[0-9]+ *')
        THEN try_cast(raw_count ->> '$' AS BIGINT) END AS download_count
FROM (SELECT *, unnest(json_extract(try_cast(assets_json AS JSON), '$[*]')) AS asset FROM release_rows)
