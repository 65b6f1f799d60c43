SELECT 'session' AS kind, session_id AS id,
       CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
            THEN TRY_CAST(event_date || ' ' || substr(event_time, 1, 8) AS TIMESTAMP) END AS ts
FROM session_sources
UNION ALL
SELECT 'conversion', conv_id,
       CASE WHEN regexp_full_match(conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
            THEN TRY_CAST(conv_date || ' ' || substr(conv_time, 1, 8) AS TIMESTAMP) END
FROM conversions
