SELECT channel_name, report_date AS date, cost, ihc, ihc_revenue,
       CASE WHEN coalesce(ihc, 1.0) = 0 THEN NULL ELSE cost / coalesce(ihc, 1.0) END AS CPO,
       CASE WHEN coalesce(cost, 1.0) = 0 THEN NULL ELSE ihc_revenue / coalesce(cost, 1.0) END AS ROAS
FROM channel_reporting
ORDER BY date, channel_name
