WITH f AS ({fact_orders}),
d AS (
    SELECT * FROM f
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
),
b AS (SELECT max(order_purchase_timestamp) AS e, max(order_purchase_timestamp) - INTERVAL 365 DAY AS s FROM d)
SELECT customer_unique_id, coalesce(sum(total_payment_brl), 0.0) AS future_spend_brl,
       CAST(count(*) AS BIGINT) AS future_orders
FROM d CROSS JOIN b
WHERE order_purchase_timestamp >= b.s AND order_purchase_timestamp <= b.e
GROUP BY customer_unique_id
