SELECT feed, scope, poll_id, member_key, actor
FROM (
    SELECT *, false AS refreshed FROM ${snapshot_members}
    UNION ALL
    SELECT feed, scope, poll_id, member_key, actor, true FROM ${scan_member_pages}
) JOIN ${newest_polls} USING (feed, scope, poll_id, refreshed)
