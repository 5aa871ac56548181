-- The observed resources, with storage accounts named after their endpoints.
SELECT * EXCLUDE (endpoint) REPLACE (
    CASE WHEN resource_type <> 'storage_account' THEN name
        WHEN endpoint IS NOT NULL THEN split_part(split_part(endpoint, '//', 2), '.', 1) END AS name
)
FROM (
    SELECT *, try_cast(sku AS JSON) AS sku_json, try_cast(properties AS JSON) AS properties_json,
        properties_json ->> '$.primaryEndpoints.blob' AS endpoint
    FROM observed_resources
)
