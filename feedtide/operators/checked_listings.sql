-- Every listing of a desired resource, with its failed checks as [attribute, expected, actual].
SELECT resource_type, subscription_id, resource_group, parent, name, listed_at,
    list_filter(
        CASE resource_type
            WHEN 'resource_group' THEN [
                ['location', d.location, o.location],
                ['properties.provisioningState', 'Succeeded', properties_json ->> '$.provisioningState']]
            WHEN 'storage_account' THEN [
                ['kind', d.kind, o.kind],
                ['sku.name', 'Standard_LRS', sku_json ->> '$.name'],
                ['sku.tier', 'Standard', sku_json ->> '$.tier']]
            WHEN 'log_analytics_workspace' THEN [['location', d.location, o.location]]
            WHEN 'file_share' THEN [
                ['properties.accessTier', 'TransactionOptimized', properties_json ->> '$.accessTier'],
                ['properties.shareQuota', '5120', properties_json ->> '$.shareQuota']]
            WHEN 'container_instance' THEN [
                ['properties.provisioningState', 'Succeeded', properties_json ->> '$.provisioningState']]
            WHEN 'container_registry' THEN [
                ['properties.adminUserEnabled', 'true', properties_json ->> '$.adminUserEnabled'],
                ['sku.name', 'Standard', sku_json ->> '$.name'],
                ['sku.tier', 'Standard', sku_json ->> '$.tier']]
            ELSE [] END,
        lambda c: NOT coalesce(c[2] = c[3], false)
    ) AS failures
FROM ${named_listings} o
JOIN (SELECT DISTINCT * FROM desired_resources) d
    USING (resource_type, subscription_id, resource_group, parent, name)
