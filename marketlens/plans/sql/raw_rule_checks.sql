SELECT 'shop_orders' AS table_name, 'null_order_id' AS rule, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations,
       CAST([] AS VARCHAR[]) AS unknown_values
FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'unknown_status',
       CAST(count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN
            ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')) AS BIGINT),
       coalesce(list_sort(list_distinct(list(order_status) FILTER (WHERE order_status NOT IN
            ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')))), [])
FROM shop_orders
UNION ALL
SELECT 'order_payments', 'negative_value', CAST(count(*) FILTER (WHERE payment_value < 0) AS BIGINT), CAST([] AS VARCHAR[])
FROM order_payments
UNION ALL
SELECT 'order_payments', 'above_50000', CAST(count(*) FILTER (WHERE payment_value > 50000) AS BIGINT), CAST([] AS VARCHAR[])
FROM order_payments
UNION ALL
SELECT 'order_items', 'zero_price', CAST(count(*) FILTER (WHERE price = 0) AS BIGINT), CAST([] AS VARCHAR[])
FROM order_items
