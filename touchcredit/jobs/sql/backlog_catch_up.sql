last AS (
  SELECT checkpoint FROM run_checkpoints WHERE status = 'success' ORDER BY run_id DESC LIMIT 1
),
acts AS (SELECT ts FROM clean_sessions UNION ALL SELECT ts FROM clean_conversions),
mark AS (
  SELECT coalesce(
    (SELECT CASE WHEN regexp_full_match(checkpoint,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
        THEN TRY_CAST(checkpoint AS TIMESTAMP) END FROM last),
    (SELECT min(ts) FROM acts)) AS m
),
span AS (
  SELECT m, CAST(epoch_us((SELECT max(ts) FROM acts)) - epoch_us(m) AS BIGINT) AS t FROM mark
),
grid AS (SELECT m, t, greatest(t // (12 * 3600000000), 1) AS n FROM span WHERE t >= 0),
chunks AS (
  SELECT CAST(i AS INTEGER) AS chunk_id,
         m + to_microseconds(CAST((2 * i * t + n) // (2 * n) AS BIGINT)) AS start_ts,
         m + to_microseconds(CAST((2 * (i + 1) * t + n) // (2 * n) AS BIGINT)) AS end_ts,
         i = n - 1 AS closed_end
  FROM grid, range(0, n) AS r(i)
),
credited AS (
  SELECT k.chunk_id, n.conv_id FROM native_scores n JOIN chunks k
    ON n.conv_ts >= k.start_ts AND (n.conv_ts < k.end_ts OR (k.closed_end AND n.conv_ts = k.end_ts))
)
SELECT k.chunk_id, k.start_ts, k.end_ts,
       count(DISTINCT c.conv_id) AS conversions, count(c.conv_id) AS rows
FROM chunks k LEFT JOIN credited c USING (chunk_id)
GROUP BY k.chunk_id, k.start_ts, k.end_ts
