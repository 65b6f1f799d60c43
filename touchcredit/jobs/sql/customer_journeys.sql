SELECT conv_id AS conversion_id, session_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestamp,
       channel_name AS channel_label, holder_engagement, closer_engagement, conversion,
       impression_interaction
FROM journey_rows
