SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
       try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
       try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
       try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
       try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
       try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date
FROM shop_orders
WHERE order_id IS NOT NULL AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
