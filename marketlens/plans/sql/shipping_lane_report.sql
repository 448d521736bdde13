WITH f AS ({fact_orders}),
points AS (SELECT DISTINCT lpad(trim(geolocation_zip_code_prefix), 5, '0') AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation),
place AS (SELECT zip, radians(median(lat)) AS lat, radians(median(lng)) AS lng FROM points GROUP BY zip),
ship AS (SELECT order_id, seller_id, sum(freight_value) AS freight FROM order_items GROUP BY ALL),
d AS (
    SELECT upper(trim(s.seller_state)) AS seller_state, upper(trim(c.customer_state)) AS customer_state, freight, f.delivery_days, f.is_late_delivery,
           CASE WHEN a.zip = b.zip THEN 0 WHEN a.zip IS NOT NULL AND b.zip IS NOT NULL
                THEN 6371 * acos(least(1, greatest(-1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng)))) END AS km
    FROM ship JOIN f ON ship.order_id = f.order_id AND f.order_status = 'delivered'
    JOIN shop_orders o ON o.order_id = ship.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    JOIN sellers s ON s.seller_id = ship.seller_id
    LEFT JOIN place a ON a.zip = lpad(trim(s.seller_zip_code_prefix), 5, '0')
    LEFT JOIN place b ON b.zip = lpad(trim(c.customer_zip_code_prefix), 5, '0')
)
SELECT seller_state, customer_state, count(*) AS shipments, count(km) AS located_shipments, median(km) AS median_distance_km,
       avg(freight) AS avg_freight_brl, avg(delivery_days) AS avg_delivery_days, avg(CAST(is_late_delivery AS INTEGER)) AS late_delivery_rate
FROM d GROUP BY ALL
