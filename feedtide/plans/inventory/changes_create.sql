SELECT DISTINCT resource_type, subscription_id, resource_group, parent, name,
    if(resource_type <> 'file_share', location, NULL) AS location,
    if(resource_type = 'storage_account', kind, NULL) AS kind,
    if(resource_type IN ('storage_account', 'container_registry'), sku, NULL) AS sku,
    if(resource_type IN ('file_share', 'container_registry'), properties, NULL) AS properties
FROM desired_resources
ANTI JOIN ${named_listings} USING (resource_type, subscription_id, resource_group, parent, name)
WHERE resource_type IN ('resource_group', 'storage_account', 'file_share', 'container_registry')
