SELECT * FROM ${snapshot_figures}
WHERE poll_id IN (SELECT min(poll_id) FROM ${timely_polls} GROUP BY feed, scope)
