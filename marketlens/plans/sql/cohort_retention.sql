WITH f AS ({fact_orders}),
d AS (SELECT customer_unique_id AS p, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m, total_payment_brl AS v
      FROM f WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL),
c AS (SELECT p, min(m) AS cohort FROM d GROUP BY p),
size AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort),
grid AS (SELECT cohort, n, unnest(range(0, CAST(datediff('month', cohort, (SELECT max(m) FROM d)) AS BIGINT) + 1)) AS k FROM size),
act AS (SELECT cohort, datediff('month', cohort, m) AS k, count(DISTINCT d.p) AS a, coalesce(sum(v), 0) AS g FROM d JOIN c ON d.p = c.p GROUP BY ALL)
SELECT grid.cohort AS cohort_month, CAST(grid.k AS INTEGER) AS month_number, n AS cohort_size, coalesce(a, 0) AS active_persons,
       100.0 * coalesce(a, 0) / n AS retention_pct, coalesce(g, 0.0) AS gmv_brl
FROM grid LEFT JOIN act ON grid.cohort = act.cohort AND grid.k = act.k
