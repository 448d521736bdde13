WITH per AS (
    SELECT c.customer_unique_id, count(*) AS n
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    GROUP BY c.customer_unique_id
)
SELECT CAST(count(*) AS BIGINT) AS unique_customers,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n <= 1) AS BIGINT) AS single_customers,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE n > 1) / count(*), 2) END AS repeat_rate_pct
FROM per
