-- Clean inputs: distinct raw rows with their copy count, the parsed timestamp,
-- the first failing reason, and conflicts between valid versions of one key.
raw_s AS (
  SELECT session_id, user_id, event_date, event_time, channel_name,
         holder_engagement, closer_engagement, impression_interaction, count(*) AS n_copies
  FROM session_sources GROUP BY ALL
),
ts_s AS (
  SELECT *, CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
             THEN TRY_CAST(event_date || ' ' || substr(event_time, 1, 8) AS TIMESTAMP) END AS ts
  FROM raw_s
),
chk_s AS (
  SELECT *, CASE
      WHEN session_id IS NULL OR user_id IS NULL OR event_date IS NULL OR event_time IS NULL
           OR channel_name IS NULL THEN 'null_required'
      WHEN ts IS NULL THEN 'bad_timestamp'
      WHEN holder_engagement IS NULL OR holder_engagement NOT IN (0, 1)
           OR closer_engagement IS NULL OR closer_engagement NOT IN (0, 1)
           OR impression_interaction IS NULL OR impression_interaction NOT IN (0, 1) THEN 'bad_flag'
    END AS r0
  FROM ts_s
),
res_s AS (
  SELECT *, CASE WHEN r0 IS NULL
                  AND sum(CASE WHEN r0 IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY session_id) > 1
             THEN 'conflicting_duplicate' ELSE r0 END AS reason
  FROM chk_s
),
clean_sessions AS (
  SELECT session_id, user_id, event_date, event_time, channel_name,
         holder_engagement, closer_engagement, impression_interaction, ts
  FROM res_s WHERE reason IS NULL
),
raw_c AS (
  SELECT conv_id, user_id, conv_date, conv_time, revenue, count(*) AS n_copies
  FROM conversions GROUP BY ALL
),
ts_c AS (
  SELECT *, CASE WHEN regexp_full_match(conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
             THEN TRY_CAST(conv_date || ' ' || substr(conv_time, 1, 8) AS TIMESTAMP) END AS ts
  FROM raw_c
),
chk_c AS (
  SELECT *, CASE
      WHEN conv_id IS NULL OR user_id IS NULL OR conv_date IS NULL OR conv_time IS NULL
           OR revenue IS NULL THEN 'null_required'
      WHEN ts IS NULL THEN 'bad_timestamp'
    END AS r0
  FROM ts_c
),
res_c AS (
  SELECT *, CASE WHEN r0 IS NULL
                  AND sum(CASE WHEN r0 IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY conv_id) > 1
             THEN 'conflicting_duplicate' ELSE r0 END AS reason
  FROM chk_c
),
clean_conversions AS (
  SELECT conv_id, user_id, conv_date, conv_time, revenue, ts FROM res_c WHERE reason IS NULL
),
raw_k AS (
  SELECT session_id, cost, count(*) AS n_copies FROM session_costs GROUP BY ALL
),
res_k AS (
  SELECT *, CASE WHEN session_id IS NULL THEN 'null_required'
                 WHEN count(*) OVER (PARTITION BY session_id) > 1 THEN 'conflicting_duplicate'
            END AS reason
  FROM raw_k
),
clean_costs AS (
  SELECT session_id, cost FROM res_k WHERE reason IS NULL
),
journeys AS (
  SELECT c.conv_id, c.user_id, c.ts AS conv_ts, c.conv_date, c.revenue,
         s.session_id, s.ts, s.event_date, s.channel_name,
         s.holder_engagement, s.closer_engagement, s.impression_interaction,
         count(*) OVER w AS n,
         count(CASE WHEN s.holder_engagement = 1 THEN 1 END) OVER w AS n_holder,
         count(CASE WHEN s.closer_engagement = 1 THEN 1 END) OVER w AS n_closer,
         row_number() OVER (PARTITION BY c.conv_id ORDER BY s.ts, s.session_id) AS pos
  FROM clean_conversions c JOIN clean_sessions s ON s.user_id = c.user_id AND s.ts < c.ts
  WINDOW w AS (PARTITION BY c.conv_id)
),
journey_rows AS (
  SELECT *, CASE WHEN pos = n THEN 1 ELSE 0 END AS conversion FROM journeys
),
native AS (
  SELECT *,
         CASE WHEN pos = 1 THEN 1.0 ELSE 0.0 END AS initializer,
         CASE WHEN n_holder > 0 THEN (CASE WHEN holder_engagement = 1 THEN 1.0 / n_holder ELSE 0.0 END)
              ELSE 1.0 / n END AS holder,
         CASE WHEN n_closer > 0 THEN (CASE WHEN closer_engagement = 1 THEN 1.0 / n_closer ELSE 0.0 END)
              ELSE conversion END AS closer
  FROM journey_rows
),
native_scores AS (
  SELECT *, (initializer + holder + closer) / 3.0 AS ihc FROM native
)
