SELECT feed, scope, poll_id, subject,
    sha256(json_object('poll_id', poll_id, 'scope', scope, 'feed', feed, 'subject', subject)::VARCHAR)
        AS alert_id,
    polled_at, new_count, total, message
FROM (
    SELECT feed, scope, poll_id, '' AS subject, new_count, total, message FROM ${member_digests}
    UNION ALL
    SELECT 'releases', scope, poll_id, asset_name, new_count, NULL, message FROM ${release_alerts}
    UNION ALL
    SELECT 'installs', scope, poll_id, '', new_count, NULL, message FROM ${install_alerts}
) JOIN polls USING (feed, scope, poll_id)
