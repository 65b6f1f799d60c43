SELECT channel_name, report_date AS date,
       CASE WHEN coalesce(cost, 1.0) = 0 THEN NULL ELSE ihc_revenue / coalesce(cost, 1.0) END AS ROAS
FROM channel_reporting
