spellings AS (
  SELECT channel_name, count(*) AS sessions,
         trim(regexp_replace(split_part(channel_name, '|', 1), '[ \t\r\n\x{00A0}]+', ' ', 'g')) AS core
  FROM clean_sessions GROUP BY channel_name
),
cores AS (SELECT core, sum(sessions) AS n FROM spellings GROUP BY core),
canonical AS (
  SELECT lower(core) AS channel, core AS canonical_name FROM cores
  QUALIFY row_number() OVER (PARTITION BY lower(core) ORDER BY n DESC, core) = 1
),
firsts AS (
  SELECT c.conv_id, c.ts AS conv_ts, c.revenue, n.canonical_name, min((s.ts, s.session_id)) AS f,
         min(s.ts) AS first_ts
  FROM clean_conversions c
  JOIN clean_sessions s ON s.user_id = c.user_id AND s.ts < c.ts
  JOIN spellings p ON p.channel_name = s.channel_name
  JOIN canonical n ON n.channel = lower(p.core)
  GROUP BY ALL
),
paths AS (
  SELECT conv_id, revenue, string_agg(canonical_name, ' > ' ORDER BY f) AS path,
         date_diff('second', min(first_ts), conv_ts) / 86400 AS days
  FROM firsts GROUP BY conv_id, conv_ts, revenue
)
SELECT path, count(*) AS conversions, sum(revenue) AS revenue, avg(days) AS avg_days
FROM paths GROUP BY path
