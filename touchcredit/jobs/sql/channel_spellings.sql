spellings AS (
  SELECT channel_name, count(*) AS sessions,
         trim(regexp_replace(split_part(channel_name, '|', 1), '[ \t\r\n\x{00A0}]+', ' ', 'g')) AS core
  FROM clean_sessions GROUP BY channel_name
),
cores AS (SELECT core, sum(sessions) AS n FROM spellings GROUP BY core),
canonical AS (
  SELECT lower(core) AS channel, core AS canonical_name FROM cores
  QUALIFY row_number() OVER (PARTITION BY lower(core) ORDER BY n DESC, core) = 1
)
SELECT channel_name, canonical_name, sessions
FROM spellings JOIN canonical ON lower(core) = channel
