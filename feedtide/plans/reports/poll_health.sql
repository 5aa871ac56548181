SELECT feed, scope, count(*) AS attempts, count(*) FILTER (NOT ok) AS failed,
    max(if(ok, 0, streak)) AS longest_failure_streak, count(DISTINCT run_id) AS runs,
    count(*) FILTER (ok AND poll_id NOT IN (SELECT poll_id FROM ${timely_polls})) AS late,
    max(gap_micros) AS max_gap_micros
FROM (
    SELECT *, count(*) OVER (PARTITION BY feed, scope, ok, island) AS streak
    FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, scope ORDER BY poll_id)
            - row_number() OVER (PARTITION BY feed, scope, ok ORDER BY poll_id) AS island
        FROM polls
    )
) LEFT JOIN ${poll_pairs} USING (feed, scope, poll_id)
GROUP BY feed, scope
