ranked AS (
  SELECT c.conv_id, s.session_id, s.ts, s.channel_name, s.holder_engagement, s.closer_engagement,
         row_number() OVER (PARTITION BY c.conv_id
                            ORDER BY CASE WHEN s.ts < c.ts THEN 1 ELSE 0 END DESC, s.ts DESC,
                                     s.session_id DESC) AS rn
  FROM clean_sessions s JOIN clean_conversions c ON s.user_id = c.user_id
)
SELECT conv_id AS conversion_id, session_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestamp,
       channel_name AS channel_label, holder_engagement, closer_engagement,
       CASE WHEN rn = 1 THEN 1 ELSE 0 END AS conversion
FROM ranked
