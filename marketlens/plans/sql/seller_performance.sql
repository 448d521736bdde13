WITH f AS ({fact_orders}),
i AS (SELECT i.seller_id, i.price, f.* FROM order_items i JOIN f ON i.order_id = f.order_id WHERE f.order_status = 'delivered'),
once AS (SELECT DISTINCT seller_id, order_id, delay_days, is_late_delivery, review_score FROM i),
o AS (SELECT seller_id, count(*) AS order_count, avg(delay_days) AS delay, avg(CAST(is_late_delivery AS INTEGER)) AS late, avg(review_score) AS review
      FROM once GROUP BY seller_id),
s AS (SELECT seller_id, count(*) AS item_count, sum(price) AS gmv FROM i GROUP BY seller_id)
SELECT s.seller_id, upper(trim(sellers.seller_state)) AS seller_state, order_count, item_count, gmv AS gmv_brl,
       delay AS avg_delay_days, late AS late_delivery_rate, review AS avg_review_score
FROM s JOIN o ON s.seller_id = o.seller_id LEFT JOIN sellers ON s.seller_id = sellers.seller_id
