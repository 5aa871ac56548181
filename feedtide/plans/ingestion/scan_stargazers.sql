SELECT * FROM ${landed_logins} WHERE feed = 'stargazers'
