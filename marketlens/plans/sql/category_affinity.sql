WITH p AS (SELECT product_id, min(product_category_name) AS native FROM products GROUP BY product_id),
c AS (SELECT product_id, coalesce(product_category_name_english, native) AS category
      FROM p LEFT JOIN category_translation t ON p.native = t.product_category_name),
b AS (SELECT DISTINCT i.order_id, c.category FROM order_items i JOIN c ON i.product_id = c.product_id
      JOIN shop_orders o ON o.order_id = i.order_id WHERE lower(trim(o.order_status)) = 'delivered' AND c.category IS NOT NULL),
n AS (SELECT category, count(*) AS n FROM b GROUP BY category),
t AS (SELECT count(DISTINCT order_id) AS t FROM b),
x AS (SELECT l.category AS a, r.category AS b, count(*) AS n FROM b l JOIN b r ON l.order_id = r.order_id AND l.category < r.category GROUP BY ALL)
SELECT x.a AS category_a, x.b AS category_b, x.n AS orders_together, x.n / t AS support, x.n / na.n AS confidence_a_b,
       x.n / nb.n AS confidence_b_a, (x.n / na.n) / (nb.n / t) AS lift
FROM x JOIN n na ON na.category = x.a JOIN n nb ON nb.category = x.b, t
