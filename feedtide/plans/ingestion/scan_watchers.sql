SELECT * FROM ${landed_logins} WHERE feed = 'watchers'
