SELECT a.conv_id, a.session_id, a.ihc, c.user_id, c.revenue, c.conv_date, s.channel_name,
       s.event_date, k.cost
FROM attribution_customer_journey a
JOIN clean_conversions c ON c.conv_id = a.conv_id
JOIN clean_sessions s ON s.session_id = a.session_id AND s.user_id = c.user_id
JOIN clean_costs k ON k.session_id = a.session_id
