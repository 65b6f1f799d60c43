once AS (
  SELECT DISTINCT ON (batch_id) batch_id, sent_at, body FROM scoring_responses ORDER BY batch_id
),
usable AS (
  SELECT batch_id, sent_at, json_extract(body, '$.value') AS value FROM once
  WHERE json_valid(body) AND TRY_CAST(json_extract(body, '$.statusCode') AS INTEGER) IN (200, 206)
),
latest AS (SELECT * FROM usable ORDER BY sent_at DESC, batch_id DESC LIMIT 1),
entries AS (
  SELECT unnest(CAST(value AS JSON[])) AS e FROM latest WHERE json_type(value) = 'ARRAY'
)
SELECT json_extract_string(e, '$.conversion_id') AS conv_id, json_extract_string(e, '$.session_id') AS session_id,
       CAST(json_extract(e, '$.ihc') AS DOUBLE) AS ihc
FROM entries
UNION ALL
SELECT conv_id, session_id, ihc FROM attribution_customer_journey WHERE NOT EXISTS (SELECT 1 FROM usable)
