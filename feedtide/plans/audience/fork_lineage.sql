WITH RECURSIVE
parents AS (
    SELECT full_name AS repo, min(scope) AS parent
    FROM fork_rows JOIN ${latest_polls} USING (feed, scope, poll_id)
    WHERE feed = 'forks' AND full_name <> scope GROUP BY full_name
),
descendants AS (
    SELECT repo, parent AS root, 1 AS depth FROM parents WHERE parent NOT IN (SELECT repo FROM parents)
    UNION ALL
    SELECT p.repo, root, depth + 1 FROM parents p JOIN descendants d ON p.parent = d.repo
)
SELECT repo, parent, root, depth FROM parents LEFT JOIN descendants USING (repo)
