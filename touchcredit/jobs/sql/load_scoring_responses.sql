once AS (
  SELECT DISTINCT ON (batch_id) batch_id, sent_at, body FROM scoring_responses ORDER BY batch_id
),
usable AS (
  SELECT batch_id, sent_at, json_extract(body, '$.value') AS value FROM once
  WHERE json_valid(body) AND TRY_CAST(json_extract(body, '$.statusCode') AS INTEGER) IN (200, 206)
    AND json_type(json_extract(body, '$.value')) = 'ARRAY'
),
entries AS (
  SELECT batch_id, sent_at, unnest(CAST(value AS JSON[])) AS e FROM usable
),
cand AS (
  SELECT batch_id, sent_at, json_extract_string(e, '$.conversion_id') AS conv_id,
         json_extract_string(e, '$.session_id') AS session_id, CAST(json_extract(e, '$.ihc') AS DOUBLE) AS ihc
  FROM entries
),
top AS (
  SELECT conv_id, arg_max(batch_id, (sent_at, batch_id)) AS batch_id FROM cand GROUP BY conv_id
)
SELECT c.conv_id, c.session_id, c.ihc FROM cand c JOIN top t USING (conv_id, batch_id)
UNION ALL
SELECT a.conv_id, a.session_id, a.ihc FROM attribution_customer_journey a
WHERE a.conv_id NOT IN (SELECT conv_id FROM top)
