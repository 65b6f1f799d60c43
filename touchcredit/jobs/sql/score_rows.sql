once AS (
  SELECT DISTINCT ON (batch_id) batch_id, body FROM scoring_responses ORDER BY batch_id
),
parsed AS (
  SELECT batch_id, TRY_CAST(json_extract(body, '$.statusCode') AS INTEGER) AS status_code,
         json_extract(body, '$.value') AS value
  FROM once WHERE json_valid(body)
),
entries AS (
  SELECT batch_id, unnest(CAST(value AS JSON[])) AS e FROM parsed
  WHERE status_code IN (200, 206) AND json_type(value) = 'ARRAY'
)
SELECT batch_id, json_extract_string(e, '$.conversion_id') AS conversion_id,
       json_extract_string(e, '$.session_id') AS session_id,
       CAST(json_extract(e, '$.initializer') AS DOUBLE) AS initializer,
       CAST(json_extract(e, '$.holder') AS DOUBLE) AS holder,
       CAST(json_extract(e, '$.closer') AS DOUBLE) AS closer,
       CAST(json_extract(e, '$.ihc') AS DOUBLE) AS ihc
FROM entries
