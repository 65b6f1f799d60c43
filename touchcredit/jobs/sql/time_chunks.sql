b AS (SELECT min(ts) AS s, max(ts) AS e FROM clean_sessions),
t AS (SELECT s, CAST(epoch_us(e) - epoch_us(s) AS BIGINT) AS span FROM b WHERE s IS NOT NULL),
n AS (SELECT s, span, greatest(span // (12 * 3600000000), 1) AS n FROM t),
c AS (SELECT s, span, n, i FROM n, range(0, n) AS r(i))
SELECT CAST(i AS INTEGER) AS chunk_id,
       s + to_microseconds(CAST((2 * i * span + n) // (2 * n) AS BIGINT)) AS start_ts,
       s + to_microseconds(CAST((2 * (i + 1) * span + n) // (2 * n) AS BIGINT)) AS end_ts,
       i = n - 1 AS closed_end
FROM c
