-- The alerts of the five membership feeds.
SELECT feed, scope, poll_id, new_count, total, names,
    icon || ' ' || new_count || ' new ' || noun || if(new_count = 1, '', 's') || ' for ' || scope
        || ' (' || lead_in || names || ')' || chr(10) || 'total ' || label || ' : ' || total AS message
FROM (
    SELECT feed, scope, poll_id, count(*) AS new_count,
        coalesce(string_agg(actor, ', ' ORDER BY actor), '') AS names
    FROM ${new_members} GROUP BY ALL
)
JOIN ${member_totals} USING (feed, scope, poll_id)
JOIN (VALUES
    ('stargazers', '⭐', 'repo stargazer', '', 'stargazers'),
    ('watchers', '👀', 'repo watcher', '', 'repo watchers'),
    ('forks', '🍴', 'repo fork', '', 'repo forks'),
    ('issues', '📊', 'repo issue', 'raised by ', 'repo issues'),
    ('followers', '🙋', 'org follower', '', 'org followers')
) wording (feed, icon, noun, lead_in, label) USING (feed)
