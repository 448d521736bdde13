WITH f AS ({fact_orders})
SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE coalesce(sum(total_payment_brl), 0.0) / count(*) END AS aov_brl
FROM f WHERE order_status IN ('delivered')
