WITH f AS ({fact_orders}),
d AS (
    SELECT * FROM f
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
),
b AS (SELECT max(order_purchase_timestamp) AS e, max(order_purchase_timestamp) - INTERVAL 365 DAY AS s FROM d),
per AS (
    SELECT customer_unique_id,
           coalesce(sum(total_payment_brl) FILTER (WHERE order_purchase_timestamp < b.s), 0.0) AS predicted,
           coalesce(sum(total_payment_brl) FILTER (WHERE order_purchase_timestamp >= b.s AND order_purchase_timestamp <= b.e), 0.0) AS actual,
           count(*) FILTER (WHERE order_purchase_timestamp < b.s) AS nobs
    FROM d CROSS JOIN b GROUP BY customer_unique_id
),
r AS (SELECT * FROM per WHERE nobs > 0),
m AS (SELECT avg(actual) AS ma FROM r)
SELECT CAST(count(*) AS BIGINT) AS n, round(avg(abs(actual - predicted)), 4) AS mae,
       round(sqrt(avg((actual - predicted) * (actual - predicted))), 4) AS rmse,
       CASE WHEN sum((actual - ma) * (actual - ma)) = 0 THEN NULL
            ELSE round(1 - sum((actual - predicted) * (actual - predicted)) / sum((actual - ma) * (actual - ma)), 4) END AS r2,
       round(coalesce(100.0 * avg(abs(actual - predicted) / abs(actual)) FILTER (WHERE actual <> 0), 0.0), 4) AS mape
FROM r CROSS JOIN m
