SELECT project_id, env, step,
    ['resource_group', 'storage_account', 'log_analytics_workspace', 'file_share', 'container_instance'][step]
        AS resource_type,
    subscription_id, names[1] AS resource_group, if(step = 4, names[2], '') AS parent, names[step] AS name,
    if(step = 4, NULL, 'eastus') AS location
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS step, [
        stack_prefix || '-rg-' || env, replace(stack_prefix, '-', '') || env,
        stack_prefix || '-logs-' || env, 'fileshare' || env, stack_prefix || '-instance'
    ] AS names
    FROM (SELECT DISTINCT project_id, subscription_id, stack_prefix, unnest(new_envs) AS env FROM projects)
    WHERE subscription_id <> '' AND stack_prefix <> '' AND env <> ''
)
