SELECT scope, count(*) AS counters, count(*) - count(number) AS fallbacks,
    sum(coalesce(number, 0))::BIGINT AS value_sum, max(coalesce(number, 0)) AS value_max
FROM (
    SELECT scope,
        CASE WHEN json_type(raw_count) = 'DOUBLE' THEN try_cast(trunc(raw_count::DOUBLE) AS BIGINT)
            ELSE download_count END AS number
    FROM ${asset_elements}
)
GROUP BY scope
