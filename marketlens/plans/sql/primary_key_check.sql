WITH k AS (
    SELECT 'shop_orders' AS table_name, ['order_id'] AS key_columns, order_id IS NULL AS has_null, count(*) AS n
    FROM shop_orders GROUP BY order_id
    UNION ALL SELECT 'shop_customers', ['customer_id'], customer_id IS NULL, count(*) FROM shop_customers GROUP BY customer_id
    UNION ALL SELECT 'order_items', ['order_id', 'order_item_id'], order_id IS NULL OR order_item_id IS NULL, count(*)
        FROM order_items GROUP BY order_id, order_item_id
    UNION ALL SELECT 'order_payments', ['order_id', 'payment_sequential'], order_id IS NULL OR payment_sequential IS NULL, count(*)
        FROM order_payments GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'order_reviews', ['review_id', 'order_id'], review_id IS NULL OR order_id IS NULL, count(*)
        FROM order_reviews GROUP BY review_id, order_id
    UNION ALL SELECT 'products', ['product_id'], product_id IS NULL, count(*) FROM products GROUP BY product_id
    UNION ALL SELECT 'sellers', ['seller_id'], seller_id IS NULL, count(*) FROM sellers GROUP BY seller_id
    UNION ALL SELECT 'category_translation', ['product_category_name'], product_category_name IS NULL, count(*)
        FROM category_translation GROUP BY product_category_name
)
SELECT table_name, key_columns,
       CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE NOT has_null AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n) FILTER (WHERE NOT has_null AND n > 1), 0) AS BIGINT) AS duplicate_rows,
       coalesce(sum(n) FILTER (WHERE has_null), 0) = 0 AND count(*) FILTER (WHERE NOT has_null AND n > 1) = 0 AS is_valid
FROM k GROUP BY table_name, key_columns
