WITH RECURSIVE
edges AS (
    SELECT login, scope, count(*) OVER (PARTITION BY login) AS follows
    FROM ${current_logins} WHERE feed = 'followers' AND login <> scope
),
accounts AS (
    SELECT account, count(*) OVER () AS n FROM (SELECT login AS account FROM edges UNION SELECT scope FROM edges)
),
ranks AS (
    SELECT 0 AS step, account, 1 / n AS score FROM accounts
    UNION ALL
    SELECT step + 1, a.account, 0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(unspent, 0) / n)
    FROM accounts a
    LEFT JOIN (
        SELECT scope, sum(score / follows) AS inflow FROM ranks JOIN edges ON login = account GROUP BY scope
    ) ON scope = a.account
    JOIN (
        SELECT step, sum(score) FILTER (login IS NULL) AS unspent
        FROM ranks LEFT JOIN (SELECT DISTINCT login FROM edges) ON login = account GROUP BY step
    ) ON step < 20
)
SELECT account, (SELECT count(*) FROM edges WHERE scope = account) AS followers, score
FROM ranks WHERE step = 20
