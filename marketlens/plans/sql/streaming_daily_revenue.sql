WITH f AS ({fact_orders})
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, coalesce(sum(total_payment_brl), 0.0) AS gmv_brl,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM f WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
GROUP BY 1
