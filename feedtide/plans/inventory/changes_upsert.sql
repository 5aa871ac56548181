SELECT resource_type, subscription_id, resource_group, parent, name,
    if(found > 0, 'update', 'create') AS action, location,
    template
        .replace('{{workspace_id}}', coalesce(workspace_id, '{{workspace_id}}'))
        .replace('{{workspace_key}}', coalesce(workspace_key, '{{workspace_key}}'))
        .replace('{{storage_key}}', coalesce(storage_key, '{{storage_key}}')) AS body,
    (contains(body, '{{workspace_id}}') AND workspace_id IS NULL
        OR contains(body, '{{workspace_key}}') AND workspace_key IS NULL
        OR contains(body, '{{storage_key}}') AND storage_key IS NULL) IS NOT true AS ready
FROM (SELECT DISTINCT *, if(resource_type = 'container_instance', properties, NULL) AS template FROM desired_resources)
JOIN ${resource_exists} USING (resource_type, subscription_id, resource_group, parent, name)
LEFT JOIN (
    SELECT subscription_id, resource_group, min(workspace_id) AS workspace_id, min(workspace_key) AS workspace_key
    FROM ${workspace_exports} JOIN desired_resources USING (subscription_id, resource_group, name)
    WHERE resource_type = 'log_analytics_workspace' GROUP BY ALL
) USING (subscription_id, resource_group)
LEFT JOIN (
    SELECT subscription_id, resource_group, min(storage_key) AS storage_key
    FROM ${storage_key_exports} JOIN desired_resources USING (subscription_id, resource_group, name)
    WHERE resource_type = 'storage_account' GROUP BY ALL
) USING (subscription_id, resource_group)
WHERE resource_type IN ('log_analytics_workspace', 'container_instance')
