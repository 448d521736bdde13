WITH p AS (SELECT product_id, min(product_category_name) AS native FROM products GROUP BY product_id),
c AS (SELECT product_id, coalesce(product_category_name_english, native) AS category
      FROM p LEFT JOIN category_translation t ON p.native = t.product_category_name),
b AS (SELECT DISTINCT i.order_id, o.customer_id, c.category FROM order_items i JOIN c ON i.product_id = c.product_id
      JOIN shop_orders o ON o.order_id = i.order_id WHERE lower(trim(o.order_status)) = 'delivered' AND c.category IS NOT NULL),
n AS (SELECT category, count(*) AS n FROM b GROUP BY category),
s AS (SELECT l.category AS because_of, r.category, count(*) / any_value(n.n) AS score
      FROM b l JOIN b r ON l.order_id = r.order_id AND l.category <> r.category JOIN n ON n.category = l.category GROUP BY ALL),
h AS (SELECT DISTINCT customer_unique_id, category FROM b JOIN shop_customers USING (customer_id)),
x AS (SELECT h.customer_unique_id, s.category, s.score, s.because_of FROM h JOIN s ON s.because_of = h.category
      WHERE NOT EXISTS (FROM h o WHERE o.customer_unique_id = h.customer_unique_id AND o.category = s.category)
      QUALIFY row_number() OVER (PARTITION BY h.customer_unique_id, s.category ORDER BY s.score DESC, s.because_of) = 1)
SELECT customer_unique_id, CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, category) AS INTEGER) AS rank, category, score, because_of
FROM x QUALIFY rank <= 5
