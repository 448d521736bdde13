WITH p AS (SELECT product_id, min(product_category_name) AS product_category_name FROM products GROUP BY product_id),
c AS (
    SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category
    FROM p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
i AS (
    SELECT coalesce(c.category, 'unknown') AS category, oi.price
    FROM order_items oi
    LEFT JOIN c ON oi.product_id = c.product_id
    WHERE oi.order_id IN (SELECT order_id FROM shop_orders WHERE lower(trim(order_status)) = 'delivered')
),
g AS (SELECT category, sum(price) AS revenue_brl, CAST(count(*) AS BIGINT) AS item_count FROM i GROUP BY category)
SELECT category, revenue_brl, item_count, revenue_brl / item_count AS avg_price_brl,
       CAST(row_number() OVER (ORDER BY revenue_brl DESC, category) AS INTEGER) AS rank
FROM g ORDER BY revenue_brl DESC, category LIMIT 20
