-- The newest poll of each series, stored or landed. A stored one wins a tie.
SELECT *
FROM (
    SELECT *, false AS refreshed FROM ${latest_polls}
    UNION ALL
    SELECT feed, scope, poll_id, true FROM ${ingest_raw_pages} WHERE status = 'complete'
)
QUALIFY row_number() OVER (PARTITION BY feed, scope ORDER BY poll_id DESC, refreshed) = 1
