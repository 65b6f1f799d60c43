once AS (
  SELECT DISTINCT ON (batch_id) batch_id, body FROM scoring_responses ORDER BY batch_id
),
parsed AS (
  SELECT batch_id, TRY_CAST(json_extract(body, '$.statusCode') AS INTEGER) AS status_code,
         CAST(json_extract(body, '$.partialFailureErrors') AS JSON[]) AS errs
  FROM once
  WHERE json_valid(body) AND json_type(json_extract(body, '$.partialFailureErrors')) = 'ARRAY'
)
SELECT batch_id, status_code, CAST(i - 1 AS INTEGER) AS position,
       coalesce(json_extract_string(errs[i], '$'), CAST(errs[i] AS VARCHAR)) AS message
FROM parsed, range(1, len(errs) + 1) AS r(i)
