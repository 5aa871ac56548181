SELECT resource_type, subscription_id, resource_group, parent, name, 'delete' AS action, found AS listed
FROM ${resource_exists} WHERE found > 0
