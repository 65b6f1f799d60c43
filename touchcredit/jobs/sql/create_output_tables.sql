SELECT * FROM (VALUES
  ('attribution_customer_journey', 'conv_id', 'string', false, 1),
  ('attribution_customer_journey', 'session_id', 'string', false, 2),
  ('attribution_customer_journey', 'ihc', 'double', false, NULL),
  ('channel_reporting', 'channel_name', 'string', false, 1),
  ('channel_reporting', 'date', 'string', false, 2),
  ('channel_reporting', 'cost', 'double', false, NULL),
  ('channel_reporting', 'ihc', 'double', false, NULL),
  ('channel_reporting', 'ihc_revenue', 'double', false, NULL)
) AS t(table_name, column_name, data_type, nullable, key_position)
