SELECT *, CASE WHEN found = 0 THEN 'missing' WHEN conforming = 0 THEN 'drifted' ELSE 'ok' END AS status
FROM (
    SELECT resource_type, subscription_id, resource_group, parent, name,
        count(listed_at) AS found, count(*) FILTER (len(failures) = 0) AS conforming
    FROM (SELECT DISTINCT * FROM desired_resources)
    LEFT JOIN ${checked_listings} USING (resource_type, subscription_id, resource_group, parent, name)
    GROUP BY ALL
)
