SELECT c.conv_id, s.session_id, s.user_id
FROM clean_sessions s JOIN clean_conversions c ON s.user_id = c.user_id
