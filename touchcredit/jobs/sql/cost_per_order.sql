SELECT channel_name, report_date AS date,
       CASE WHEN coalesce(ihc, 1.0) = 0 THEN NULL ELSE cost / coalesce(ihc, 1.0) END AS CPO
FROM channel_reporting
