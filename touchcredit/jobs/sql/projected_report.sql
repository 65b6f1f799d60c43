-- The native report with the growth that the credit of each date still has ahead of it.
span AS (SELECT max(conv_date)::DATE AS last_day FROM clean_conversions),
lags AS (
  SELECT event_date::DATE AS day, conv_date::DATE - event_date::DATE AS lag, sum(ihc) AS ihc FROM native_scores GROUP BY ALL
),
growth AS (
  SELECT k, coalesce(sum(CASE WHEN lag <= k + 1 THEN ihc END) / nullif(sum(CASE WHEN lag <= k THEN ihc END), 0), 1) AS g
  FROM range(0, 400) t(k), lags, span WHERE day <= last_day - (k + 1)::INT GROUP BY k
),
spend AS (
  SELECT s.channel_name, s.event_date, sum(coalesce(k.cost, 0.0)) AS cost
  FROM clean_sessions s LEFT JOIN clean_costs k ON k.session_id = s.session_id GROUP BY ALL
),
credit AS (
  SELECT channel_name, event_date, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue FROM native_scores GROUP BY ALL
),
ages AS (SELECT DISTINCT event_date, greatest(last_day - event_date::DATE, 0) AS age FROM clean_sessions, span),
factors AS (SELECT event_date, coalesce(product(g), 1) AS factor FROM ages LEFT JOIN growth ON k >= age GROUP BY event_date),
report AS (
  SELECT channel_name, event_date, cost, factor, coalesce(ihc, 0) * factor AS orders, coalesce(ihc_revenue, 0) * factor AS revenue
  FROM spend JOIN factors USING (event_date) LEFT JOIN credit USING (channel_name, event_date)
)
SELECT channel_name, event_date AS date, cost, factor, orders AS projected_ihc, revenue AS projected_revenue,
       CASE WHEN orders <> 0 THEN cost / orders END AS CPO, CASE WHEN cost <> 0 THEN revenue / cost END AS ROAS
FROM report
