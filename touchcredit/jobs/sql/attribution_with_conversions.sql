SELECT a.conv_id, a.session_id, a.ihc, c.user_id, c.revenue, c.conv_date
FROM attribution_customer_journey a JOIN clean_conversions c ON c.conv_id = a.conv_id
