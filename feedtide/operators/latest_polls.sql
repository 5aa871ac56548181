-- The latest successful poll of each series.
SELECT feed, scope, max(poll_id) AS poll_id FROM polls WHERE ok GROUP BY ALL
