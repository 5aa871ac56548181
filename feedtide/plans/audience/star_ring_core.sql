-- Each step recounts the edges that survived the one before, until all or none survive.
WITH RECURSIVE peeled AS (
    SELECT 0 AS step, scope, login,
        count(*) OVER (PARTITION BY login) AS login_repos, count(*) OVER (PARTITION BY scope) AS repo_logins
    FROM ${gained_stars}
    UNION ALL
    SELECT step + 1, scope, login, count(*) OVER (PARTITION BY login), count(*) OVER (PARTITION BY scope)
    FROM (
        SELECT *, login_repos >= 4 AND repo_logins >= 8 AS survives FROM peeled
        QUALIFY survives AND NOT bool_and(survives) OVER ()
    )
)
SELECT scope, login, login_repos, repo_logins FROM peeled
QUALIFY bool_and(login_repos >= 4 AND repo_logins >= 8) OVER (PARTITION BY step)
