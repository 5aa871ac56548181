WITH totals AS ${asset_totals}
SELECT scope, coalesce(reported, 0)::BIGINT AS reported, coalesce(gated, 0)::BIGINT AS gated,
    coalesce(decreased, 0)::BIGINT AS decreased, coalesce(unmatched, 0)::BIGINT AS unmatched
FROM (SELECT DISTINCT scope FROM polls WHERE ok AND feed = 'releases')
LEFT JOIN (
    SELECT scope, sum(delta) FILTER (alerted) AS reported,
        sum(delta) FILTER (delta > 0 AND NOT alerted) AS gated, sum(-delta) FILTER (delta < 0) AS decreased
    FROM ${asset_deltas} GROUP BY scope
) USING (scope)
LEFT JOIN (
    SELECT cur.scope, sum(cur.download_count) AS unmatched
    FROM totals cur JOIN ${pairs} p ON cur.poll_id = p.poll_id
    LEFT JOIN totals prev ON prev.poll_id = p.prev_poll_id AND prev.asset_name = cur.asset_name
    WHERE prev.download_count IS NULL GROUP BY cur.scope
) USING (scope)
