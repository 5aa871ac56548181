SELECT scope, poll_id, new_count, total, message FROM ${member_digests} WHERE feed = 'followers'
