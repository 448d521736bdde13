WITH b AS (
    SELECT min(ts) AS lo, max(ts) AS hi
    FROM (SELECT try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts FROM shop_orders)
),
d AS (
    SELECT CAST(g AS DATE) AS date_id
    FROM b, generate_series(CAST(CAST(lo AS DATE) AS TIMESTAMP),
                            CAST(CASE WHEN hi > CAST(CAST(hi AS DATE) AS TIMESTAMP) THEN CAST(hi AS DATE) + 1 ELSE CAST(hi AS DATE) END AS TIMESTAMP),
                            INTERVAL 1 DAY) AS s(g)
)
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(month(date_id) AS INTEGER) AS month, CAST(weekofyear(date_id) AS INTEGER) AS week_of_year,
       CAST(isodow(date_id) - 1 AS INTEGER) AS day_of_week, CAST(day(date_id) AS INTEGER) AS day_of_month,
       isodow(date_id) >= 6 AS is_weekend, monthname(date_id) AS month_name, dayname(date_id) AS day_name
FROM d
