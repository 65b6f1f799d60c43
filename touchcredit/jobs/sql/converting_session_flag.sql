ranked AS (
  SELECT c.conv_id, s.session_id, CASE WHEN s.ts < c.ts THEN 1 ELSE 0 END AS during_session_can,
         row_number() OVER (PARTITION BY c.conv_id
                            ORDER BY CASE WHEN s.ts < c.ts THEN 1 ELSE 0 END DESC, s.ts DESC,
                                     s.session_id DESC) AS rn
  FROM clean_sessions s JOIN clean_conversions c ON s.user_id = c.user_id
)
SELECT conv_id, session_id, during_session_can, CAST(rn AS INTEGER) AS rn,
       CASE WHEN rn = 1 THEN 1 ELSE 0 END AS conversion
FROM ranked
