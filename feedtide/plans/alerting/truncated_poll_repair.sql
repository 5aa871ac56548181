WITH held AS (SELECT DISTINCT poll_id, member_key FROM ${snapshot_members}),
neighbours AS (
    SELECT feed, scope, poll_id, lag(poll_id) OVER series AS before_id, lead(poll_id) OVER series AS after_id
    FROM polls WHERE ok WINDOW series AS (PARTITION BY feed, scope ORDER BY poll_id)
),
truncated AS (
    SELECT feed, scope, p.poll_id, count(*) AS expected, count(*) - count(own.member_key) AS missing
    FROM neighbours p
    JOIN held b ON b.poll_id = before_id
    JOIN held a ON a.poll_id = after_id AND a.member_key = b.member_key
    LEFT JOIN held own ON own.poll_id = p.poll_id AND own.member_key = b.member_key
    GROUP BY feed, scope, p.poll_id HAVING missing >= 3 AND 2 * missing > expected
),
sound AS (SELECT * FROM polls ANTI JOIN truncated USING (poll_id) WHERE ok),
followed AS (
    SELECT *, (
        SELECT min(s.poll_id) FROM sound s WHERE s.feed = t.feed AND s.scope = t.scope AND s.poll_id > t.poll_id
    ) AS next_poll_id
    FROM truncated t
)
SELECT followed.*, coalesce(raised.new_count, 0) AS alerted_count,
    coalesce(corrected.new_count, 0) AS corrected_count, corrected.message
FROM followed
LEFT JOIN ${member_digests} raised ON raised.poll_id = next_poll_id
LEFT JOIN (WITH polls AS (FROM sound) FROM ${member_digests}) corrected ON corrected.poll_id = next_poll_id
