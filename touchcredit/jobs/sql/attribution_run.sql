spend AS (
  SELECT s.channel_name, s.event_date, sum(coalesce(k.cost, 0.0)) AS cost
  FROM clean_sessions s LEFT JOIN clean_costs k ON k.session_id = s.session_id
  GROUP BY s.channel_name, s.event_date
),
credit AS (
  SELECT channel_name, event_date, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
  FROM native_scores GROUP BY channel_name, event_date
),
report AS (
  SELECT p.channel_name, p.event_date AS date, p.cost,
         coalesce(c.ihc, 0.0) AS ihc, coalesce(c.ihc_revenue, 0.0) AS ihc_revenue
  FROM spend p LEFT JOIN credit c USING (channel_name, event_date)
)
SELECT channel_name, date, cost, ihc, ihc_revenue,
       CASE WHEN ihc = 0 THEN NULL ELSE cost / ihc END AS CPO,
       CASE WHEN cost = 0 THEN NULL ELSE ihc_revenue / cost END AS ROAS
FROM report
