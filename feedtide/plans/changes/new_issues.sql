SELECT scope, poll_id, try_cast(member_key AS BIGINT) AS issue_id, actor AS reporter
FROM ${new_members} WHERE feed = 'issues'
