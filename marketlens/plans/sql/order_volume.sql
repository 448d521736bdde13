WITH f AS ({fact_orders})
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS order_count FROM f WHERE order_status IN ('delivered')
