SELECT order_id, CAST(count(*) AS BIGINT) AS item_count, sum(price) AS item_total_brl,
       sum(freight_value) AS freight_total_brl
FROM order_items GROUP BY order_id
