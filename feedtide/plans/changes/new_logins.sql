SELECT feed, scope, poll_id, actor AS login
FROM ${new_members} WHERE feed IN ('stargazers', 'watchers', 'followers')
