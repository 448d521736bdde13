WITH f AS ({fact_orders}),
d AS (
    SELECT * FROM f
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
),
b AS (SELECT max(order_purchase_timestamp) AS e, max(order_purchase_timestamp) - INTERVAL 90 DAY AS s FROM d),
obs AS (SELECT d.* FROM d CROSS JOIN b WHERE d.order_purchase_timestamp < b.s),
lab AS (
    SELECT DISTINCT customer_unique_id FROM d CROSS JOIN b
    WHERE order_purchase_timestamp >= b.s AND order_purchase_timestamp <= b.e
),
per AS (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS last_ts, CAST(count(*) AS BIGINT) AS frequency,
           coalesce(sum(total_payment_brl), 0.0) AS monetary_brl, avg(review_score) AS avg_review_score,
           avg(delivery_days) AS avg_delivery_days, avg(payment_installments) AS avg_installments,
           avg(item_count) AS item_count_mean,
           CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_delivery_count,
           avg(CASE WHEN payment_type = 'credit_card' THEN 1.0 ELSE 0.0 END) AS pct_credit_card
    FROM obs GROUP BY customer_unique_id
),
ptype AS (
    SELECT customer_unique_id, payment_type FROM (
        SELECT customer_unique_id, payment_type,
               row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, payment_type) AS rn
        FROM obs WHERE payment_type IS NOT NULL GROUP BY customer_unique_id, payment_type
    ) WHERE rn = 1
),
cat AS (
    SELECT p.product_id, t.product_category_name_english AS category_en
    FROM (SELECT product_id, min(product_category_name) AS product_category_name FROM products GROUP BY product_id) p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
it AS (
    SELECT obs.customer_unique_id, oi.seller_id, cat.category_en
    FROM order_items oi JOIN obs ON oi.order_id = obs.order_id LEFT JOIN cat ON oi.product_id = cat.product_id
),
itp AS (
    SELECT customer_unique_id, CAST(count(DISTINCT category_en) AS BIGINT) AS unique_categories,
           CAST(count(DISTINCT seller_id) AS BIGINT) AS unique_sellers
    FROM it GROUP BY customer_unique_id
),
topc AS (
    SELECT customer_unique_id, category_en FROM (
        SELECT customer_unique_id, category_en,
               row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, category_en) AS rn
        FROM it WHERE category_en IS NOT NULL GROUP BY customer_unique_id, category_en
    ) WHERE rn = 1
),
st AS (
    SELECT customer_unique_id, upper(trim(arg_min(customer_state, customer_id))) AS customer_state
    FROM shop_customers GROUP BY customer_unique_id
)
SELECT per.customer_unique_id,
       CAST(floor((epoch(b.s) - epoch(per.last_ts)) / 86400) AS INTEGER) AS recency_days,
       per.frequency, per.monetary_brl, per.avg_review_score, per.avg_delivery_days, per.avg_installments,
       per.item_count_mean, per.late_delivery_count,
       per.late_delivery_count / per.frequency AS late_delivery_rate,
       st.customer_state, ptype.payment_type AS preferred_payment_type,
       coalesce(topc.category_en, 'unknown') AS top_category,
       coalesce(itp.unique_categories, 1) AS unique_categories, coalesce(itp.unique_sellers, 1) AS unique_sellers,
       per.pct_credit_card,
       CAST(CASE WHEN lab.customer_unique_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS churned_90d
FROM per CROSS JOIN b
LEFT JOIN ptype ON per.customer_unique_id = ptype.customer_unique_id
LEFT JOIN itp ON per.customer_unique_id = itp.customer_unique_id
LEFT JOIN topc ON per.customer_unique_id = topc.customer_unique_id
LEFT JOIN st ON per.customer_unique_id = st.customer_unique_id
LEFT JOIN lab ON per.customer_unique_id = lab.customer_unique_id
