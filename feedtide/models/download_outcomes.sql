-- The downloads in the week from the cut, of the repositories that can be forecast.
SELECT scope, coalesce(sum(gain) FILTER (polled_at >= '2025-03-10'), 0)::BIGINT AS actual
FROM polls
LEFT JOIN (SELECT poll_id, sum(delta) AS gain FROM ${asset_deltas} WHERE delta > 0 GROUP BY poll_id)
    USING (poll_id)
WHERE ok AND feed = 'releases' AND polled_at < '2025-03-17'
GROUP BY scope
HAVING count(*) FILTER (polled_at < '2025-03-10') >= 2 AND max(polled_at) >= '2025-03-10'
