WITH RECURSIVE
links AS (SELECT unnest([scope_a, scope_b]) AS near, unnest([scope_b, scope_a]) AS far FROM ${shared_audience}),
reached AS (
    SELECT scope, scope AS other FROM polls WHERE ok AND feed = 'stargazers'
    UNION
    SELECT scope, far FROM reached JOIN links ON near = other
)
SELECT scope, min(other) AS cluster, count(*) AS cluster_size FROM reached GROUP BY scope
