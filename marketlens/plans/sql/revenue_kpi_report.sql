WITH f AS ({fact_orders}),
a AS (
    SELECT
        coalesce(sum(total_payment_brl) FILTER (WHERE order_status = 'delivered'), 0.0) AS gmv_brl,
        CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS order_count,
        count(*) FILTER (WHERE order_status = 'delivered') AS delivered_rows,
        CAST(count(*) AS BIGINT) AS total_orders,
        CAST(count(*) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled_orders,
        coalesce(sum(total_payment_brl) FILTER (WHERE order_status = 'canceled'), 0.0) AS canceled_gmv,
        CAST(count(*) FILTER (WHERE order_status = 'delivered' AND delivery_days IS NOT NULL) AS BIGINT) AS delivered_n,
        avg(delivery_days) FILTER (WHERE order_status = 'delivered') AS avg_delivery_days,
        quantile_cont(delivery_days, 0.5) FILTER (WHERE order_status = 'delivered' AND delivery_days IS NOT NULL) AS median_delivery_days,
        quantile_cont(delivery_days, 0.95) FILTER (WHERE order_status = 'delivered' AND delivery_days IS NOT NULL) AS p95_delivery_days,
        count(*) FILTER (WHERE order_status = 'delivered' AND delivery_days IS NOT NULL AND delay_days <= 0) AS on_time,
        avg(delay_days) FILTER (WHERE order_status = 'delivered' AND delivery_days IS NOT NULL) AS avg_delay_days,
        min(order_purchase_timestamp) AS period_start,
        max(order_purchase_timestamp) AS period_end,
        CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS unique_customers,
        avg(review_score) AS avg_review_score
    FROM f
)
SELECT gmv_brl, order_count,
       CASE WHEN delivered_rows = 0 THEN 0.0 ELSE gmv_brl / delivered_rows END AS aov_brl,
       total_orders, canceled_orders,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE round(100.0 * canceled_orders / total_orders, 3) END AS cancellation_rate_pct,
       round(canceled_gmv, 2) AS canceled_gmv_brl,
       delivered_n, avg_delivery_days, median_delivery_days, p95_delivery_days,
       CASE WHEN delivered_n = 0 THEN NULL ELSE 100.0 * on_time / delivered_n END AS on_time_pct,
       avg_delay_days, period_start, period_end, unique_customers, avg_review_score
FROM a
