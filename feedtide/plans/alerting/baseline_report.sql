SELECT * FROM ${snapshot_figures}
WHERE poll_id IN (SELECT min(poll_id) FROM polls WHERE ok GROUP BY feed, scope)
