WITH o AS (
    SELECT count(*) AS total_orders,
           min(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS first_purchase,
           max(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS last_purchase
    FROM shop_orders
)
SELECT CAST(total_orders AS BIGINT) AS total_orders,
       (SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) FROM shop_customers) AS unique_customers,
       first_purchase, last_purchase,
       CAST(floor((epoch(last_purchase) - epoch(first_purchase)) / 86400) AS INTEGER) AS span_days,
       (SELECT sum(payment_value) FROM order_payments) AS total_gmv_brl,
       (SELECT avg(payment_value) FROM order_payments) AS mean_payment_brl,
       (SELECT avg(price) FROM order_items) AS mean_item_price_brl,
       (SELECT avg(review_score) FROM order_reviews) AS mean_review_score,
       (SELECT CAST(count(DISTINCT product_category_name) AS BIGINT) FROM products) AS n_categories,
       (SELECT CAST(count(DISTINCT seller_id) AS BIGINT) FROM sellers) AS n_sellers
FROM o
