SELECT event_date AS date, count(DISTINCT conv_id) AS n_conversions, count(*) AS n_rows
FROM journey_rows GROUP BY event_date
