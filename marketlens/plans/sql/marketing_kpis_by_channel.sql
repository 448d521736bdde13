SELECT channel, CAST(count(*) AS BIGINT) AS campaigns, coalesce(sum(spend_brl), 0.0) AS spend_brl,
       sum(attributed_revenue_brl) AS revenue_brl, CAST(sum(conversions) AS BIGINT) AS conversions,
       avg(CASE WHEN coalesce(spend_brl, 0) = 0 THEN 0.0 ELSE round(attributed_revenue_brl / spend_brl, 6) END) AS avg_roas,
       avg(CASE WHEN coalesce(impressions, 0) = 0 THEN 0.0 ELSE round(clicks / impressions, 6) END) AS avg_ctr
FROM campaigns GROUP BY channel
