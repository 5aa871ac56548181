SELECT DISTINCT subscription_id, resource_group, name,
    try_cast(properties AS JSON) ->> '$.customerId' AS workspace_id, primary_shared_key AS workspace_key
FROM observed_resources JOIN resource_keys USING (resource_type, subscription_id, resource_group, name)
WHERE resource_type = 'log_analytics_workspace'
