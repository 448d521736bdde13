WITH t AS (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type) AS rn
    FROM order_payments WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type
)
SELECT p.order_id,
       CASE WHEN sum(payment_value) < 0 THEN 0.0 ELSE sum(payment_value) END AS total_payment_brl,
       CAST(max(payment_installments) AS INTEGER) AS payment_installments,
       any_value(t.payment_type) AS payment_type
FROM order_payments p LEFT JOIN (SELECT * FROM t WHERE rn = 1) t ON p.order_id = t.order_id
GROUP BY p.order_id
