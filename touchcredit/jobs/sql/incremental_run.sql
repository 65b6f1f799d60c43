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
)
SELECT conv_id, session_id, ihc FROM native_scores WHERE conv_ts >= (SELECT m FROM mark)
