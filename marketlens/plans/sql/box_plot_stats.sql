WITH pay AS (
    SELECT order_id, CASE WHEN sum(payment_value) < 0 THEN 0.0 ELSE sum(payment_value) END AS v
    FROM order_payments GROUP BY order_id
),
o AS (SELECT lower(trim(s.order_status)) AS order_status, pay.v FROM shop_orders s JOIN pay ON s.order_id = pay.order_id),
q AS (
    SELECT order_status, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM o GROUP BY order_status
)
SELECT q.order_status, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(o.v) FILTER (WHERE o.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(o.v) FILTER (WHERE o.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE o.v < q.q1 - 1.5 * (q.q3 - q.q1) OR o.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN o ON q.order_status = o.order_status
GROUP BY q.order_status, q.n, q.q1, q.median, q.q3
