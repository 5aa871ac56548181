SELECT resource_type, subscription_id, resource_group, parent, name,
    count(listed_at) AS found, max(listed_at) AS last_listed_at
FROM (SELECT DISTINCT * FROM desired_resources)
LEFT JOIN ${named_listings} USING (resource_type, subscription_id, resource_group, parent, name)
GROUP BY ALL
