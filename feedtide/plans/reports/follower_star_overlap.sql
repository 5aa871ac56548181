WITH logins AS ${current_logins}
SELECT r.scope, count(s.login) AS stargazers, count(w.login) AS also_watch, count(f.login) AS also_follow,
    count(w.login || f.login) AS all_three,
    (SELECT count(*) FROM logins o WHERE o.feed = 'followers' AND o.scope = split_part(r.scope, '/', 1))
        - count(f.login) AS followers_only
FROM (SELECT DISTINCT scope FROM polls WHERE ok AND feed = 'stargazers') r
LEFT JOIN logins s ON s.feed = 'stargazers' AND s.scope = r.scope
LEFT JOIN logins w ON w.feed = 'watchers' AND w.scope = r.scope AND w.login = s.login
LEFT JOIN logins f ON f.feed = 'followers' AND f.scope = split_part(r.scope, '/', 1) AND f.login = s.login
GROUP BY r.scope
