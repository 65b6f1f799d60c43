SELECT a.conv_id, a.session_id, a.ihc,
       CASE WHEN c.conv_id IS NULL THEN 'unknown_conversion'
            WHEN s.session_id IS NULL THEN 'unknown_session'
            ELSE 'other_users_session' END AS reason
FROM attribution_customer_journey a
LEFT JOIN clean_conversions c ON c.conv_id = a.conv_id
LEFT JOIN clean_sessions s ON s.session_id = a.session_id
WHERE c.conv_id IS NULL OR s.session_id IS NULL OR s.user_id <> c.user_id
