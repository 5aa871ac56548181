SELECT scope, poll_id, page, item_no AS release_no, asset_no, item ->> '$.tag_name' AS tag_name,
    string_split(asset ->> '$.browser_download_url', '/')[-1] AS asset_name,
    CASE WHEN regexp_full_match(asset ->> '$.download_count', ' *[+-]?[0-9]+ *')
        THEN try_cast(asset ->> '$.download_count' AS BIGINT) END AS download_count
FROM (
    SELECT *, unnest(assets) AS asset, generate_subscripts(assets, 1)::INT AS asset_no
    FROM (SELECT *, json_extract(item, '$.assets[*]') AS assets FROM ${page_elements})
    WHERE feed = 'releases'
)
