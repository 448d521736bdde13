WITH c AS (SELECT * FROM item_costs QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY cost_id DESC) = 1),
p AS (SELECT product_id, min(product_category_name) AS native FROM products GROUP BY product_id),
x AS (SELECT CAST(date_trunc('month', try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
             coalesce(t.product_category_name_english, p.native, 'unknown') AS category, i.price, c.unit_cost_brl AS cost,
             i.price - coalesce(c.discount_brl, 0) AS net
      FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND lower(trim(o.order_status)) = 'delivered'
      LEFT JOIN c ON c.order_id = i.order_id AND c.order_item_id = i.order_item_id
      LEFT JOIN p ON p.product_id = i.product_id LEFT JOIN category_translation t ON t.product_category_name = p.native),
g AS (SELECT month, category, count(*) AS item_count, round(sum(price), 2) AS revenue_brl, count(cost) AS costed_items,
             round(coalesce(sum(net) FILTER (cost IS NOT NULL), 0), 2) AS net_revenue_brl, round(coalesce(sum(cost), 0), 2) AS cost_brl,
             round(coalesce(sum(net - cost), 0), 2) AS gross_margin_brl
      FROM x WHERE month IS NOT NULL GROUP BY month, category)
SELECT *, CASE WHEN net_revenue_brl <> 0 THEN 100 * gross_margin_brl / net_revenue_brl END AS gross_margin_pct FROM g
