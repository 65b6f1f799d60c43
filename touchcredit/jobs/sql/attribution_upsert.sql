SELECT conv_id, session_id, ihc FROM attribution_customer_journey
WHERE conv_id NOT IN (SELECT conv_id FROM clean_conversions)
UNION ALL
SELECT conv_id, session_id, ihc FROM native_scores
