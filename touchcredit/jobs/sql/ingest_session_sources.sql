SELECT * FROM clean_sessions
