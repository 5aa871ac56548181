SELECT feed, scope, poll_id, subject, channel,
    CASE channel
        WHEN 'slack' THEN json_object(
            'text', message, 'username', 'slackbot', 'icon_emoji', ':chart_with_upwards_trend:',
            'mrkdwn', true)
        ELSE json_object('content', message)
    END::VARCHAR AS payload
FROM ${all_alerts} JOIN (SELECT DISTINCT scope, channel FROM ${live_routes}) USING (scope)
