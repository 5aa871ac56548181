SELECT resource_type, subscription_id, resource_group, parent, name,
    failure[1] AS attribute, failure[2] AS expected, min(failure[3]) AS actual, count(*) AS failing
FROM (SELECT *, unnest(failures) AS failure FROM ${checked_listings})
GROUP BY ALL
