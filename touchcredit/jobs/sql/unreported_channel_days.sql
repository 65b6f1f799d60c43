SELECT DISTINCT s.channel_name, s.event_date AS date
FROM attribution_customer_journey a
JOIN clean_conversions c ON c.conv_id = a.conv_id
JOIN clean_sessions s ON s.session_id = a.session_id AND s.user_id = c.user_id
JOIN clean_costs k ON k.session_id = a.session_id
WHERE NOT EXISTS (SELECT 1 FROM channel_reporting z
                  WHERE z.channel_name = s.channel_name AND z.report_date = s.event_date)
