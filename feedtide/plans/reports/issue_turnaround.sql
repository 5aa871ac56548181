SELECT scope, count(*) AS opened, count(closed_at) AS closed,
    median((epoch_us(noticed_at) - epoch_us(created_at)) / 3.6e9) AS median_notice_hours,
    median((epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9) AS median_open_hours
FROM (
    SELECT scope, min(created_at) AS created_at, first(polled_at ORDER BY seq) AS noticed_at,
        last(next_at ORDER BY seq) AS closed_at
    FROM issue_rows
    JOIN (
        SELECT *, row_number() OVER series AS seq, lead(polled_at) OVER series AS next_at
        FROM polls WHERE ok AND feed = 'issues' WINDOW series AS (PARTITION BY scope ORDER BY poll_id)
    ) USING (feed, scope, poll_id)
    WHERE issue_id IS NOT NULL
    GROUP BY scope, issue_id HAVING min(seq) > 1
)
GROUP BY scope
