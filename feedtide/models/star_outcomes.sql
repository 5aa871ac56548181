-- The stars held at the cut, and whether each was gone at its repository's last poll.
WITH stars AS (SELECT DISTINCT poll_id, member_key FROM ${snapshot_members})
SELECT scope, held.member_key AS login, kept.member_key IS NULL AS departed
FROM (
    SELECT scope, max(poll_id) FILTER (polled_at < '2025-03-10') AS cut_id,
        max(poll_id) FILTER (polled_at >= '2025-03-10') AS final_id
    FROM polls WHERE ok AND feed = 'stargazers' GROUP BY scope
)
JOIN stars held ON held.poll_id = cut_id
LEFT JOIN stars kept ON kept.poll_id = final_id AND kept.member_key = held.member_key
WHERE final_id IS NOT NULL
