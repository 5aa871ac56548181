SELECT feed, scope, poll_id, new_count, total, names FROM ${member_digests}
