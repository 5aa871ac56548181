SELECT feed, scope, poll_id, count(*) AS new_count,
    coalesce(string_agg(actor, ', ' ORDER BY actor) FILTER (place <= 10), '') AS names,
    count(*) - count(actor) FILTER (place <= 10) AS unnamed
FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY actor NULLS LAST) AS place
    FROM ${new_members}
)
GROUP BY ALL
