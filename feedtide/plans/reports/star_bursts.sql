WITH compared AS MATERIALIZED ${pairs}, arrivals AS MATERIALIZED ${new_members}
SELECT scope, poll_id, new_count, median(new_count) OVER history AS usual
FROM (
    SELECT scope, poll_id, count(member_key) AS new_count
    FROM compared LEFT JOIN arrivals USING (feed, scope, poll_id)
    WHERE feed = 'stargazers' GROUP BY ALL
)
WINDOW history AS (PARTITION BY scope ORDER BY poll_id ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history >= 3 AND new_count >= 5 AND new_count >= 4 * usual
