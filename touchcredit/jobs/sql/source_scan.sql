SELECT session_id, user_id, event_date, event_time, channel_name,
       holder_engagement, closer_engagement, impression_interaction
FROM session_sources
