SELECT conv_id, count(*) AS n_rows, sum(ihc) AS ihc_sum, min(ihc) AS ihc_min, max(ihc) AS ihc_max,
       abs(sum(ihc) - 1) <= 0.00005 * count(*) AND min(ihc) >= 0 AND max(ihc) <= 1 AS ok
FROM attribution_customer_journey GROUP BY conv_id
