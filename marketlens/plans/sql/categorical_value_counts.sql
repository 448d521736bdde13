WITH v AS (
    SELECT 'order_status' AS column_name, order_status AS value, count(*) AS n, sum(count(*)) OVER () AS total
    FROM shop_orders GROUP BY order_status
    UNION ALL
    SELECT 'payment_type', payment_type, count(*), sum(count(*)) OVER () FROM order_payments GROUP BY payment_type
    UNION ALL
    SELECT 'customer_state', customer_state, count(*), sum(count(*)) OVER () FROM shop_customers GROUP BY customer_state
    UNION ALL
    SELECT 'review_score', CAST(review_score AS VARCHAR), count(*), sum(count(*)) OVER () FROM order_reviews GROUP BY review_score
)
SELECT column_name, value, CAST(n AS BIGINT) AS row_count, round(100.0 * n / total, 2) AS pct,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM v
