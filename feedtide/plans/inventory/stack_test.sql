SELECT subscription_id, resource_group, count(*) AS resources,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'drifted') AS n_drifted,
    count(*) FILTER (status = 'missing') AS n_missing,
    bool_and(status = 'ok') AS passed,
    first(resource_type ORDER BY place NULLS LAST, resource_type, name) FILTER (status <> 'ok') AS failed_type,
    first(name ORDER BY place NULLS LAST, resource_type, name) FILTER (status <> 'ok') AS failed_name
FROM (
    SELECT *, list_position([
        'resource_group', 'storage_account', 'log_analytics_workspace', 'file_share',
        'container_instance', 'container_registry'
    ], resource_type) AS place
    FROM ${resource_conforms}
)
GROUP BY ALL
