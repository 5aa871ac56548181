WITH polled AS (
    SELECT feed, scope, polled_at::DATE AS day, count(*) AS ok_polls, arg_max(total, poll_id) AS total
    FROM ${member_totals} JOIN polls USING (feed, scope, poll_id) GROUP BY ALL
),
calendar AS (
    SELECT feed, scope, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM polled GROUP BY feed, scope
),
filled AS (
    SELECT c.*, if(p.day = c.day, ok_polls, 0) AS ok_polls, total
    FROM calendar c ASOF JOIN polled p ON c.feed = p.feed AND c.scope = p.scope AND c.day >= p.day
)
SELECT today.*, today.total - earlier.total AS gain_7d
FROM filled today
LEFT JOIN filled earlier
    ON earlier.feed = today.feed AND earlier.scope = today.scope AND earlier.day = today.day - 7
