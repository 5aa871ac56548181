SELECT resource_type, subscription_id, resource_group, parent, name, listings,
    if(last_ok_at = last_listed_at, 'ok', 'drifted') AS status, last_listed_at, last_ok_at
FROM (
    SELECT resource_type, subscription_id, resource_group, parent, name, count(*) AS listings,
        max(listed_at) AS last_listed_at, max(listed_at) FILTER (len(failures) = 0) AS last_ok_at
    FROM ${checked_listings} GROUP BY ALL
)
