spend AS (
  SELECT s.event_date AS date, sum(coalesce(k.cost, 0.0)) AS spend
  FROM clean_sessions s LEFT JOIN clean_costs k ON k.session_id = s.session_id
  GROUP BY s.event_date
),
per_conv AS (
  SELECT conv_id, sum(ihc * revenue) AS attributed FROM native_scores GROUP BY conv_id
),
rev AS (
  SELECT c.conv_date AS date,
         sum(CASE WHEN p.conv_id IS NOT NULL THEN c.revenue ELSE 0.0 END) AS revenue,
         sum(coalesce(p.attributed, 0.0)) AS attributed_revenue,
         sum(CASE WHEN p.conv_id IS NULL THEN c.revenue ELSE 0.0 END) AS unattributed_revenue
  FROM clean_conversions c LEFT JOIN per_conv p ON p.conv_id = c.conv_id
  GROUP BY c.conv_date
),
dates AS (SELECT date FROM spend UNION SELECT date FROM rev)
SELECT d.date, coalesce(s.spend, 0.0) AS spend, coalesce(s.spend, 0.0) AS reported_cost,
       coalesce(r.revenue, 0.0) AS revenue, coalesce(r.attributed_revenue, 0.0) AS attributed_revenue,
       coalesce(r.unattributed_revenue, 0.0) AS unattributed_revenue
FROM dates d LEFT JOIN spend s USING (date) LEFT JOIN rev r USING (date)
