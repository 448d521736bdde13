WITH f AS ({fact_orders}),
p AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS period_start,
           coalesce(sum(total_payment_brl), 0.0) AS gmv_brl, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
    FROM f WHERE order_status IN ('delivered') AND order_purchase_timestamp IS NOT NULL
    GROUP BY 1
)
SELECT strftime(period_start, '%Y-%m') AS period, period_start, gmv_brl, order_count,
       CASE WHEN order_count = 0 THEN 0.0 ELSE gmv_brl / order_count END AS aov_brl
FROM p
