SELECT conv_id AS conversion_id, session_id,
       to_json({'conversion_id': conv_id, 'session_id': session_id,
                'timestamp': strftime(ts, '%Y-%m-%d %H:%M:%S'), 'channel_label': channel_name,
                'holder_engagement': holder_engagement, 'closer_engagement': closer_engagement,
                'conversion': conversion, 'impression_interaction': impression_interaction})::VARCHAR
         AS record
FROM journey_rows
