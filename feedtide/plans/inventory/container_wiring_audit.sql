WITH listings AS ${named_listings}
SELECT subscription_id, resource_group, c.name,
    count(*) FILTER (
        o.resource_type = 'log_analytics_workspace' AND (o.properties_json ->> '$.customerId') = workspace_id
    ) > 0 AS logs_ok,
    count(*) FILTER (o.resource_type = 'file_share' AND o.parent = account AND o.name = share) > 0 AS share_ok,
    count(*) FILTER (o.resource_type = 'storage_account' AND o.name = account) > 0 AS account_ok
FROM (
    SELECT *, properties_json ->> '$.diagnostics.logAnalytics.workspaceId' AS workspace_id,
        properties_json ->> '$.volumes[0].file.storageAccountName' AS account,
        properties_json ->> '$.volumes[0].file.shareName' AS share
    FROM listings WHERE resource_type = 'container_instance' AND name IS NOT NULL
) c
JOIN listings o USING (subscription_id, resource_group)
GROUP BY ALL
