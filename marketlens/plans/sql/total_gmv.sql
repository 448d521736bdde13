WITH f AS ({fact_orders})
SELECT coalesce(sum(total_payment_brl), 0.0) AS gmv_brl FROM f WHERE order_status IN ('delivered')
