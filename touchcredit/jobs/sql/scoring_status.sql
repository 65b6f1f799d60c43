once AS (
  SELECT DISTINCT ON (batch_id) batch_id, body FROM scoring_responses ORDER BY batch_id
),
parsed AS (
  SELECT batch_id,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.statusCode') AS INTEGER) END
           AS status_code,
         CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.value')) = 'ARRAY'
              THEN json_array_length(json_extract(body, '$.value')) END AS n_value,
         CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.partialFailureErrors')) = 'ARRAY'
              THEN json_array_length(json_extract(body, '$.partialFailureErrors')) END AS n_err
  FROM once
)
SELECT batch_id, status_code,
       CASE WHEN status_code = 200 THEN 'success' WHEN status_code = 206 THEN 'partial'
            ELSE 'failed' END AS outcome,
       CAST(CASE WHEN status_code IN (200, 206) THEN coalesce(n_value, 0) ELSE 0 END AS INTEGER)
         AS n_scores,
       CAST(coalesce(n_err, 0) AS INTEGER) AS n_errors
FROM parsed
