WITH f AS ({fact_orders}),
o AS (SELECT customer_unique_id AS p, order_purchase_timestamp AS t, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS k
      FROM f WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL),
w AS (SELECT p, max(t) FILTER (k = 2) AS second, date_diff('second', min(t), coalesce(max(t) FILTER (k = 2), (SELECT max(t) FROM o))) // 86400 AS d FROM o GROUP BY p),
r AS (SELECT d, count(second) AS returned, (SELECT count(*) FROM w v WHERE v.d >= w.d) AS at_risk FROM w GROUP BY d)
SELECT CAST(d AS INTEGER) AS days, at_risk, returned, (SELECT product(1 - s.returned / s.at_risk) FROM r s WHERE s.d <= r.d) AS waiting_share FROM r WHERE returned > 0
