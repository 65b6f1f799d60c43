SELECT s.channel_name, s.event_date AS date,
       sum(coalesce(k.cost, 1.0)) AS cost, avg(a.ihc) AS ihc,
       sum(coalesce(k.cost, 0.0) * a.ihc) AS ihc_revenue
FROM attribution_customer_journey a
JOIN clean_conversions c ON c.conv_id = a.conv_id
JOIN clean_sessions s ON s.session_id = a.session_id AND s.user_id = c.user_id
JOIN clean_costs k ON k.session_id = a.session_id
GROUP BY s.channel_name, s.event_date
