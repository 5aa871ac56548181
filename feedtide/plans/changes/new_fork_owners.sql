SELECT scope, poll_id, actor AS login FROM ${new_members} WHERE feed = 'forks'
