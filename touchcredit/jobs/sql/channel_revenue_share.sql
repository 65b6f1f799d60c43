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
  SELECT p.channel_name, p.cost, coalesce(c.ihc, 0.0) AS ihc, coalesce(c.ihc_revenue, 0.0) AS ihc_revenue
  FROM spend p LEFT JOIN credit c USING (channel_name, event_date)
),
per AS (
  SELECT channel_name, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
  FROM report GROUP BY channel_name
),
tot AS (SELECT sum(cost) AS c, sum(ihc_revenue) AS r FROM report)
SELECT channel_name, cost, ihc, ihc_revenue,
       CASE WHEN ihc <> 0 THEN cost / ihc END AS CPO,
       CASE WHEN cost <> 0 THEN ihc_revenue / cost END AS ROAS,
       CASE WHEN tot.c <> 0 THEN cost / tot.c END AS spend_share,
       CASE WHEN tot.r <> 0 THEN ihc_revenue / tot.r END AS revenue_share
FROM per, tot
