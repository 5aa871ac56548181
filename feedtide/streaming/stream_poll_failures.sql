SELECT *, failed / attempts AS failure_rate, failed >= 3 AND 2 * failed >= attempts AS outage
FROM (
    SELECT feed, date_trunc('hour', polled_at) - to_hours(back) AS window_start, count(*) AS attempts,
        count(*) FILTER (NOT ok) AS failed
    FROM (SELECT *, unnest([0, 1]) AS back FROM polls WHERE landed_at <= polled_at + INTERVAL 6 HOUR)
    GROUP BY ALL
)
