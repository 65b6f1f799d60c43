SELECT session_id, user_id, ts, channel_name, event_date FROM clean_sessions
