SELECT c.conv_id, s.session_id, s.ts AS session_ts, c.ts AS conv_ts,
       CASE WHEN s.ts < c.ts THEN 1 ELSE 0 END AS during_session_can
FROM clean_sessions s JOIN clean_conversions c ON s.user_id = c.user_id
