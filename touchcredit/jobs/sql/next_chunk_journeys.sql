last AS (
  SELECT checkpoint FROM run_checkpoints WHERE status = 'success' ORDER BY run_id DESC LIMIT 1
),
mark AS (
  SELECT coalesce(
    (SELECT CASE WHEN regexp_full_match(checkpoint,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
        THEN TRY_CAST(checkpoint AS TIMESTAMP) END FROM last),
    (SELECT min(ts) FROM (SELECT ts FROM clean_sessions UNION ALL SELECT ts FROM clean_conversions))
  ) AS m
),
span AS (
  SELECT m, CAST(epoch_us((SELECT max(ts) FROM clean_sessions)) - epoch_us(m) AS BIGINT) AS t FROM mark
),
grid AS (
  SELECT m, t, t // (12 * 3600000000) AS n FROM span
),
chunk AS (
  SELECT m AS a, m + to_microseconds(CAST((2 * t + n) // (2 * n) AS BIGINT)) AS b FROM grid WHERE n > 0
),
ranked AS (
  SELECT c.conv_id, s.session_id, s.ts, s.channel_name, s.holder_engagement, s.closer_engagement,
         row_number() OVER (PARTITION BY c.conv_id
                            ORDER BY CASE WHEN s.ts < c.ts THEN 1 ELSE 0 END DESC, s.ts DESC,
                                     s.session_id DESC) AS rn
  FROM clean_sessions s JOIN clean_conversions c ON s.user_id = c.user_id, chunk
  WHERE s.ts BETWEEN chunk.a AND chunk.b
)
SELECT conv_id AS conversion_id, session_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestamp,
       channel_name AS channel_label, holder_engagement, closer_engagement,
       CASE WHEN rn = 1 THEN 1 ELSE 0 END AS conversion
FROM ranked
