last AS (
  SELECT run_id AS last_run_id, checkpoint FROM run_checkpoints
  WHERE status = 'success' ORDER BY run_id DESC LIMIT 1
),
m AS (
  SELECT (SELECT last_run_id FROM last) AS last_run_id,
         (SELECT CASE WHEN regexp_full_match(checkpoint,
             '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
             THEN TRY_CAST(checkpoint AS TIMESTAMP) END FROM last) AS mark
),
acts AS (SELECT ts, 1 AS s FROM clean_sessions UNION ALL SELECT ts, 0 FROM clean_conversions)
SELECT m.last_run_id, m.mark,
       (SELECT count(*) FROM run_checkpoints r
        WHERE r.status = 'failed' AND (m.last_run_id IS NULL OR r.run_id > m.last_run_id)) AS failed_after,
       coalesce((SELECT bool_or(status = 'running') FROM run_checkpoints), false) AS running,
       (SELECT max(ts) FROM acts) AS pending_to,
       (SELECT count(*) FROM acts WHERE s = 1 AND (m.mark IS NULL OR ts >= m.mark)) AS pending_sessions,
       (SELECT count(*) FROM acts WHERE s = 0 AND (m.mark IS NULL OR ts >= m.mark)) AS pending_conversions
FROM m
