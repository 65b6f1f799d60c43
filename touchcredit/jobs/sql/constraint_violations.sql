-- Violations of the declared keys, required columns, flag ranges and timestamp formats.
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'session_sources' AS table_name, 'null_session_id' AS check_name, count(*) FILTER (WHERE session_id IS NULL) AS violations FROM session_sources
UNION ALL
SELECT 'session_sources' AS table_name, 'null_user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM session_sources
UNION ALL
SELECT 'session_sources' AS table_name, 'null_event_date' AS check_name, count(*) FILTER (WHERE event_date IS NULL) AS violations FROM session_sources
UNION ALL
SELECT 'session_sources' AS table_name, 'null_event_time' AS check_name, count(*) FILTER (WHERE event_time IS NULL) AS violations FROM session_sources
UNION ALL
SELECT 'session_sources' AS table_name, 'null_channel_name' AS check_name, count(*) FILTER (WHERE channel_name IS NULL) AS violations FROM session_sources
UNION ALL
SELECT 'session_sources' AS table_name, 'null_holder_engagement' AS check_name, count(*) FILTER (WHERE holder_engagement IS NULL) AS violations FROM session_sources
UNION ALL
SELECT 'session_sources' AS table_name, 'null_closer_engagement' AS check_name, count(*) FILTER (WHERE closer_engagement IS NULL) AS violations FROM session_sources
UNION ALL
SELECT 'session_sources' AS table_name, 'null_impression_interaction' AS check_name, count(*) FILTER (WHERE impression_interaction IS NULL) AS violations FROM session_sources
UNION ALL
SELECT 'session_sources', 'flag_holder_engagement', count(*) FILTER (WHERE holder_engagement IS NOT NULL AND holder_engagement NOT IN (0, 1)) FROM session_sources
UNION ALL
SELECT 'session_sources', 'flag_closer_engagement', count(*) FILTER (WHERE closer_engagement IS NOT NULL AND closer_engagement NOT IN (0, 1)) FROM session_sources
UNION ALL
SELECT 'session_sources', 'flag_impression_interaction', count(*) FILTER (WHERE impression_interaction IS NOT NULL AND impression_interaction NOT IN (0, 1)) FROM session_sources
UNION ALL
SELECT 'session_sources', 'bad_timestamp', count(*) FILTER (WHERE event_date IS NOT NULL AND event_time IS NOT NULL AND NOT (
    regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
    AND TRY_CAST(event_date || ' ' || substr(event_time, 1, 8) AS TIMESTAMP) IS NOT NULL)) FROM session_sources
UNION ALL
SELECT 'session_sources', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM session_sources GROUP BY session_id)
UNION ALL
SELECT 'conversions' AS table_name, 'null_conv_id' AS check_name, count(*) FILTER (WHERE conv_id IS NULL) AS violations FROM conversions
UNION ALL
SELECT 'conversions' AS table_name, 'null_user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM conversions
UNION ALL
SELECT 'conversions' AS table_name, 'null_conv_date' AS check_name, count(*) FILTER (WHERE conv_date IS NULL) AS violations FROM conversions
UNION ALL
SELECT 'conversions' AS table_name, 'null_conv_time' AS check_name, count(*) FILTER (WHERE conv_time IS NULL) AS violations FROM conversions
UNION ALL
SELECT 'conversions' AS table_name, 'null_revenue' AS check_name, count(*) FILTER (WHERE revenue IS NULL) AS violations FROM conversions
UNION ALL
SELECT 'conversions', 'bad_timestamp', count(*) FILTER (WHERE conv_date IS NOT NULL AND conv_time IS NOT NULL AND NOT (
    regexp_full_match(conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
    AND TRY_CAST(conv_date || ' ' || substr(conv_time, 1, 8) AS TIMESTAMP) IS NOT NULL)) FROM conversions
UNION ALL
SELECT 'conversions', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM conversions GROUP BY conv_id)
UNION ALL
SELECT 'session_costs' AS table_name, 'null_session_id' AS check_name, count(*) FILTER (WHERE session_id IS NULL) AS violations FROM session_costs
UNION ALL
SELECT 'session_costs', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM session_costs GROUP BY session_id)
UNION ALL
SELECT 'attribution_customer_journey' AS table_name, 'null_conv_id' AS check_name, count(*) FILTER (WHERE conv_id IS NULL) AS violations FROM attribution_customer_journey
UNION ALL
SELECT 'attribution_customer_journey' AS table_name, 'null_session_id' AS check_name, count(*) FILTER (WHERE session_id IS NULL) AS violations FROM attribution_customer_journey
UNION ALL
SELECT 'attribution_customer_journey' AS table_name, 'null_ihc' AS check_name, count(*) FILTER (WHERE ihc IS NULL) AS violations FROM attribution_customer_journey
UNION ALL
SELECT 'attribution_customer_journey', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM attribution_customer_journey GROUP BY conv_id, session_id)
UNION ALL
SELECT 'channel_reporting' AS table_name, 'null_channel_name' AS check_name, count(*) FILTER (WHERE channel_name IS NULL) AS violations FROM channel_reporting
UNION ALL
SELECT 'channel_reporting' AS table_name, 'null_report_date' AS check_name, count(*) FILTER (WHERE report_date IS NULL) AS violations FROM channel_reporting
UNION ALL
SELECT 'channel_reporting' AS table_name, 'null_cost' AS check_name, count(*) FILTER (WHERE cost IS NULL) AS violations FROM channel_reporting
UNION ALL
SELECT 'channel_reporting' AS table_name, 'null_ihc' AS check_name, count(*) FILTER (WHERE ihc IS NULL) AS violations FROM channel_reporting
UNION ALL
SELECT 'channel_reporting' AS table_name, 'null_ihc_revenue' AS check_name, count(*) FILTER (WHERE ihc_revenue IS NULL) AS violations FROM channel_reporting
UNION ALL
SELECT 'channel_reporting', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM channel_reporting GROUP BY channel_name, report_date)
)
