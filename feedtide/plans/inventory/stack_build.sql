SELECT resource_type, subscription_id, resource_group, parent, name,
    CASE WHEN d.name IS NULL THEN 'unmanaged' WHEN o.name IS NULL THEN 'created'
        WHEN resource_type IN ('log_analytics_workspace', 'container_instance') THEN 'updated'
        ELSE 'kept' END AS action,
    if(action = 'kept', o.location, coalesce(d.location, o.location)) AS location,
    if(action = 'kept', o.kind, coalesce(d.kind, o.kind)) AS kind,
    if(action = 'kept', o.sku, coalesce(d.sku, o.sku)) AS sku,
    if(action = 'kept', o.properties, coalesce(d.properties, o.properties)) AS properties
FROM (SELECT DISTINCT * FROM desired_resources) d
FULL JOIN (
    SELECT * FROM ${named_listings} WHERE name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY resource_type, subscription_id, resource_group, parent, name
        ORDER BY listed_at DESC, location DESC NULLS LAST, kind DESC NULLS LAST, sku DESC NULLS LAST,
            properties DESC NULLS LAST
    ) = 1
) o USING (resource_type, subscription_id, resource_group, parent, name)
