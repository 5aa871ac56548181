SELECT resource_type, subscription_id, resource_group, parent, name, location, kind,
    sku_json ->> '$.name' AS sku_name, sku_json ->> '$.tier' AS sku_tier,
    properties_json ->> '$.provisioningState' AS provisioning_state,
    properties_json ->> '$.accessTier' AS access_tier,
    CASE WHEN regexp_full_match(properties_json ->> '$.shareQuota', ' *[+-]?[0-9]+ *')
        THEN try_cast(properties_json ->> '$.shareQuota' AS BIGINT) END AS share_quota,
    CASE properties_json ->> '$.adminUserEnabled' WHEN 'true' THEN true WHEN 'false' THEN false END
        AS admin_enabled
FROM ${named_listings}
