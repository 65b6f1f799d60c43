spend AS (
  SELECT s.channel_name, s.event_date, sum(coalesce(k.cost, 0.0)) AS cost
  FROM clean_sessions s LEFT JOIN clean_costs k ON k.session_id = s.session_id
  GROUP BY s.channel_name, s.event_date
),
credit AS (
  SELECT s.channel_name, s.event_date, sum(a.ihc) AS ihc, sum(a.ihc * c.revenue) AS ihc_revenue
  FROM attribution_customer_journey a
  JOIN clean_conversions c ON c.conv_id = a.conv_id
  JOIN clean_sessions s ON s.session_id = a.session_id AND s.user_id = c.user_id
  GROUP BY s.channel_name, s.event_date
)
SELECT p.channel_name, p.event_date AS date, p.cost,
       coalesce(c.ihc, 0.0) AS ihc, coalesce(c.ihc_revenue, 0.0) AS ihc_revenue
FROM spend p LEFT JOIN credit c USING (channel_name, event_date)
