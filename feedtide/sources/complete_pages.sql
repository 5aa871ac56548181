-- The pages of the complete landed polls.
SELECT feed, scope, poll_id, page, document
FROM ${latest_copies} JOIN ${ingest_raw_pages} USING (feed, scope, poll_id)
WHERE status = 'complete'
