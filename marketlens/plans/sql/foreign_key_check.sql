WITH r AS (
    SELECT 'shop_orders.customer_id' AS child, 'shop_customers.customer_id' AS parent, o.customer_id AS ref,
           o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) AS orphan
    FROM shop_orders o
    UNION ALL SELECT 'order_items.order_id', 'shop_orders.order_id', order_id,
           order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM order_items
    UNION ALL SELECT 'order_items.product_id', 'products.product_id', product_id,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) FROM order_items
    UNION ALL SELECT 'order_items.seller_id', 'sellers.seller_id', seller_id,
           seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) FROM order_items
    UNION ALL SELECT 'order_payments.order_id', 'shop_orders.order_id', order_id,
           order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM order_payments
    UNION ALL SELECT 'order_reviews.order_id', 'shop_orders.order_id', order_id,
           order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM order_reviews
)
SELECT child, parent, CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE ref IS NULL) AS BIGINT) AS null_refs,
       CAST(count(DISTINCT ref) FILTER (WHERE orphan) AS BIGINT) AS orphan_values
FROM r GROUP BY child, parent
