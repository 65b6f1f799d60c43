SELECT channel_name, count(DISTINCT conv_id) AS journeys,
       sum(initializer) AS first_touch_orders, sum(CAST(conversion AS DOUBLE)) AS last_touch_orders,
       sum(ihc) AS ihc_orders, sum(initializer * revenue) AS first_touch_revenue,
       sum(conversion * revenue) AS last_touch_revenue, sum(ihc * revenue) AS ihc_revenue
FROM native_scores GROUP BY channel_name
