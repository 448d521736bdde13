WITH i AS (SELECT order_id, sum(price + freight_value) AS due FROM order_items GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM i UNION SELECT order_id FROM p)
SELECT ids.order_id, lower(trim(o.order_status)) AS order_status, round(coalesce(due, 0), 2) AS due_brl, round(coalesce(paid, 0), 2) AS paid_brl,
       round(coalesce(paid, 0) - coalesce(due, 0), 2) AS difference_brl,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN p.order_id IS NULL THEN 'no_payment' WHEN i.order_id IS NULL THEN 'no_items'
            WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS issue
FROM ids LEFT JOIN shop_orders o ON o.order_id = ids.order_id LEFT JOIN i ON i.order_id = ids.order_id LEFT JOIN p ON p.order_id = ids.order_id
WHERE round(coalesce(paid, 0) - coalesce(due, 0), 2) <> 0
