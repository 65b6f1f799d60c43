SELECT c.conv_id, c.user_id, c.ts, c.revenue,
       CASE WHEN NOT EXISTS (SELECT 1 FROM clean_sessions s WHERE s.user_id = c.user_id)
            THEN 'no_sessions' ELSE 'no_earlier_session' END AS reason
FROM clean_conversions c
WHERE NOT EXISTS (SELECT 1 FROM clean_sessions s WHERE s.user_id = c.user_id AND s.ts < c.ts)
