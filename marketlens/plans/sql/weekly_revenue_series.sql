WITH f AS ({fact_orders}),
w AS (
    SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week,
           coalesce(sum(total_payment_brl), 0.0) AS gmv_brl, count(*) AS order_count
    FROM f WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY 1
),
cal AS (
    SELECT CAST(g AS DATE) AS week
    FROM (SELECT min(week) AS lo, max(week) AS hi FROM w), generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY) AS s(g)
)
SELECT cal.week, coalesce(w.gmv_brl, 0.0) AS gmv_brl, CAST(coalesce(w.order_count, 0) AS BIGINT) AS order_count
FROM cal LEFT JOIN w ON cal.week = w.week
