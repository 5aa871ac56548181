SELECT feed, scope, poll_id, member_key, actor FROM ${new_members:live_pairs}
