SELECT min(ts) AS start_ts, max(ts) AS end_ts FROM clean_sessions
