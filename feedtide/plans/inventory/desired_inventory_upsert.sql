SELECT DISTINCT resource_type, subscription_id, resource_group, parent, name,
    CASE WHEN d.name IS NULL THEN 'inserted'
        WHEN r.name IS NOT NULL AND r.location IS DISTINCT FROM d.location THEN 'updated'
        ELSE 'kept' END AS action,
    if(r.name IS NULL, d.location, r.location) AS location,
    if(d.name IS NULL AND resource_type = 'storage_account', 'StorageV2', d.kind) AS kind
FROM desired_resources d
FULL JOIN ${resource_names} r USING (resource_type, subscription_id, resource_group, parent, name)
