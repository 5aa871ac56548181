SELECT scope, poll_id, string_split(url, '/')[-1] AS asset_name, count(*) AS files,
    sum(download_count)::BIGINT AS download_count
FROM ${asset_elements} JOIN polls USING (feed, scope, poll_id)
WHERE ok AND feed = 'releases' AND url IS NOT NULL
GROUP BY ALL
