SELECT scope, poll_id, release_id, url, string_split(url, '/')[-1] AS asset_name, download_count
FROM ${asset_elements} JOIN polls USING (feed, scope, poll_id)
WHERE ok AND feed = 'releases'
