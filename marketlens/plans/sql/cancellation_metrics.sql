WITH f AS ({fact_orders}),
a AS (
    SELECT CAST(count(*) AS BIGINT) AS total_orders,
           CAST(count(*) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled_orders,
           coalesce(sum(total_payment_brl) FILTER (WHERE order_status = 'canceled'), 0.0) AS g
    FROM f
)
SELECT total_orders, canceled_orders,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE round(100.0 * canceled_orders / total_orders, 3) END AS cancellation_rate_pct,
       round(g, 2) AS canceled_gmv_brl
FROM a
