SELECT DISTINCT subscription_id, resource_group, name,
    try_cast(keys_json AS JSON) ->> '$[0].value' AS storage_key
FROM resource_keys WHERE resource_type = 'storage_account'
