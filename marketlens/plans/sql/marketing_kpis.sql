WITH m AS (
    SELECT CASE WHEN coalesce(impressions, 0) = 0 THEN 0.0 ELSE round(clicks / impressions, 6) END AS ctr,
           CASE WHEN coalesce(clicks, 0) = 0 THEN 0.0 ELSE round(conversions / clicks, 6) END AS cr,
           spend_brl, attributed_revenue_brl, conversions
    FROM campaigns
),
a AS (
    SELECT coalesce(sum(spend_brl), 0.0) AS s, coalesce(sum(attributed_revenue_brl), 0.0) AS r,
           CAST(coalesce(sum(conversions), 0) AS BIGINT) AS c, avg(ctr) AS ctr, avg(cr) AS cr
    FROM m
)
SELECT round(s, 2) AS total_spend_brl, round(r, 2) AS total_revenue_brl, c AS total_conversions,
       CASE WHEN s = 0 THEN 0.0 ELSE round(r / s, 4) END AS roas,
       CASE WHEN c = 0 THEN 0.0 ELSE round(s / c, 4) END AS cac_brl,
       round(ctr, 4) AS avg_ctr, round(cr, 4) AS avg_conversion_rate
FROM a
