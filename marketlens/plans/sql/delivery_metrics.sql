WITH f AS ({fact_orders}),
d AS (SELECT * FROM f WHERE order_status = 'delivered' AND delivery_days IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n, avg(delivery_days) AS avg_delivery_days,
       quantile_cont(delivery_days, 0.5) AS median_delivery_days,
       quantile_cont(delivery_days, 0.95) AS p95_delivery_days,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE delay_days <= 0) / count(*) END AS on_time_pct,
       avg(delay_days) AS avg_delay_days
FROM d
