-- The native report over canonical channels, with the credit of 'Direct' given to the other sessions of each journey.
cores AS (
  SELECT channel_name, count(*) AS n,
         trim(regexp_replace(split_part(channel_name, '|', 1), '[ \t\r\n\x{00A0}]+', ' ', 'g')) AS core
  FROM clean_sessions GROUP BY channel_name
),
totals AS (SELECT core, sum(n) AS n FROM cores GROUP BY core),
named AS (
  SELECT channel_name AS spelling, canonical_name FROM cores JOIN (
    SELECT lower(core) AS channel, core AS canonical_name FROM totals
    QUALIFY row_number() OVER (PARTITION BY lower(core) ORDER BY n DESC, core) = 1) ON lower(core) = channel
),
shares AS (
  SELECT a.*, canonical_name, canonical_name = 'Direct' AS gives,
         sum(CASE WHEN canonical_name = 'Direct' THEN ihc ELSE 0 END) OVER w AS taken,
         sum(CASE WHEN canonical_name = 'Direct' THEN 0 ELSE ihc END) OVER w AS rest,
         count(CASE WHEN canonical_name <> 'Direct' THEN 1 END) OVER w AS others
  FROM native_scores a JOIN named ON spelling = channel_name WINDOW w AS (PARTITION BY conv_id)
),
moved AS (
  SELECT canonical_name, event_date, revenue,
         CASE WHEN others = 0 THEN ihc WHEN gives THEN 0 WHEN rest > 0 THEN ihc + taken * ihc / rest ELSE taken / others END AS ihc
  FROM shares
),
spend AS (
  SELECT canonical_name, event_date, sum(coalesce(cost, 0.0)) AS cost
  FROM clean_sessions s JOIN named ON spelling = s.channel_name LEFT JOIN clean_costs k ON k.session_id = s.session_id
  GROUP BY ALL
),
credit AS (SELECT canonical_name, event_date, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue FROM moved GROUP BY ALL),
report AS (
  SELECT canonical_name, event_date, cost, coalesce(ihc, 0.0) AS ihc, coalesce(ihc_revenue, 0.0) AS ihc_revenue
  FROM spend LEFT JOIN credit USING (canonical_name, event_date)
)
SELECT canonical_name AS channel_name, event_date AS date, cost, ihc, ihc_revenue,
       CASE WHEN ihc <> 0 THEN cost / ihc END AS CPO, CASE WHEN cost <> 0 THEN ihc_revenue / cost END AS ROAS
FROM report
