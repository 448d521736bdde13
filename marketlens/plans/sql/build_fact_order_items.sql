SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
       try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date,
       CASE WHEN price < 0 THEN 0.0 ELSE price END AS price_brl,
       CASE WHEN freight_value < 0 THEN 0.0 ELSE freight_value END AS freight_value_brl
FROM order_items
