-- All pairs of repositories that share a current stargazer.
WITH stars AS (
    SELECT *, count(*) OVER (PARTITION BY scope) AS size FROM ${current_logins} WHERE feed = 'stargazers'
)
SELECT a.scope AS scope_a, b.scope AS scope_b, count(*) AS shared, a.size + b.size - count(*) AS either
FROM stars a JOIN stars b ON a.login = b.login AND a.scope < b.scope
GROUP BY a.scope, b.scope, a.size, b.size
