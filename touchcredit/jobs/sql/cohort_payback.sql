-- Visitors by the canonical channel and week of their first session, with cost and revenue up to each week since.
cores AS (
  SELECT channel_name, count(*) AS n,
         trim(regexp_replace(split_part(channel_name, '|', 1), '[ \t\r\n\x{00A0}]+', ' ', 'g')) AS core
  FROM clean_sessions GROUP BY channel_name
),
totals AS (SELECT core, sum(n) AS n FROM cores GROUP BY core),
named AS (
  SELECT channel_name AS spelling, canonical_name FROM cores JOIN (
    SELECT lower(core) AS channel, core AS canonical_name FROM totals
    QUALIFY row_number() OVER (PARTITION BY lower(core) ORDER BY n DESC, core) = 1) ON lower(core) = channel
),
firsts AS (
  SELECT user_id, ts AS first_ts, canonical_name, date_trunc('week', ts)::DATE AS week
  FROM clean_sessions JOIN named ON spelling = channel_name
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id) = 1
),
happened AS (
  SELECT user_id, canonical_name, week, date_diff('day', week, date_trunc('week', ts)::DATE) // 7 AS age,
         coalesce(cost, 0.0) AS cost, 0.0 AS revenue, false AS buys
  FROM clean_sessions s JOIN firsts USING (user_id) LEFT JOIN clean_costs k ON k.session_id = s.session_id
  UNION ALL
  SELECT user_id, canonical_name, week, date_diff('day', week, date_trunc('week', ts)::DATE) // 7, 0.0, revenue, true
  FROM clean_conversions JOIN firsts USING (user_id) WHERE ts >= first_ts
),
ages AS (SELECT DISTINCT canonical_name, week, age FROM happened),
sizes AS (SELECT canonical_name, week, count(*) AS visitors FROM firsts GROUP BY ALL)
SELECT a.canonical_name AS channel_name, strftime(a.week, '%Y-%m-%d') AS week, a.age::INT AS age, visitors,
       count(DISTINCT CASE WHEN buys THEN user_id END) AS buyers, sum(cost) AS cost, sum(revenue) AS revenue
FROM ages a JOIN sizes USING (canonical_name, week)
JOIN happened h ON h.canonical_name = a.canonical_name AND h.week = a.week AND h.age <= a.age
GROUP BY ALL
