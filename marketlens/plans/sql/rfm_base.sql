WITH f AS ({fact_orders}),
d AS (
    SELECT * FROM f
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
),
s AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS snap FROM d),
per AS (
    SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS frequency,
           coalesce(sum(total_payment_brl), 0.0) AS m, max(order_purchase_timestamp) AS last_ts
    FROM d GROUP BY customer_unique_id
),
p2 AS (
    SELECT per.*, CAST(floor((epoch(s.snap) - epoch(last_ts)) / 86400) AS INTEGER) AS recency_days,
           CAST(s.snap AS DATE) AS snapshot_date
    FROM per CROSS JOIN s
),
e AS (SELECT quantile_cont(recency_days, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q, count(*) AS n FROM p2),
r AS (
    SELECT p2.*,
           row_number() OVER (ORDER BY frequency, customer_unique_id) AS fr,
           row_number() OVER (ORDER BY m, customer_unique_id) AS mr
    FROM p2
),
sc AS (
    SELECT r.*,
           6 - CASE WHEN recency_days <= q[2] THEN 1 WHEN recency_days <= q[3] THEN 2
                    WHEN recency_days <= q[4] THEN 3 WHEN recency_days <= q[5] THEN 4 ELSE 5 END AS rs,
           CASE WHEN 5 * (fr - 1) <= 1 * (n - 1) THEN 1 WHEN 5 * (fr - 1) <= 2 * (n - 1) THEN 2
                WHEN 5 * (fr - 1) <= 3 * (n - 1) THEN 3 WHEN 5 * (fr - 1) <= 4 * (n - 1) THEN 4 ELSE 5 END AS fs,
           CASE WHEN 5 * (mr - 1) <= 1 * (n - 1) THEN 1 WHEN 5 * (mr - 1) <= 2 * (n - 1) THEN 2
                WHEN 5 * (mr - 1) <= 3 * (n - 1) THEN 3 WHEN 5 * (mr - 1) <= 4 * (n - 1) THEN 4 ELSE 5 END AS ms
    FROM r CROSS JOIN e
),
rfm AS (
    SELECT customer_unique_id, frequency, round(m, 2) AS monetary_brl, recency_days, snapshot_date,
           CAST(rs AS INTEGER) AS recency_score, CAST(fs AS INTEGER) AS frequency_score,
           CAST(ms AS INTEGER) AS monetary_score, CAST(rs + fs + ms AS INTEGER) AS rfm_score,
           CASE
               WHEN rs >= 4 AND fs >= 4 AND ms >= 4 THEN 'Champions'
               WHEN rs >= 3 AND fs >= 4 THEN 'Loyal Customers'
               WHEN rs >= 4 AND fs <= 2 THEN 'Recent Customers'
               WHEN rs >= 3 AND fs >= 3 AND ms >= 3 THEN 'Potential Loyalists'
               WHEN rs >= 3 AND fs <= 2 AND ms >= 3 THEN 'Promising'
               WHEN rs <= 2 AND fs >= 3 AND ms >= 3 THEN 'At Risk'
               WHEN rs <= 2 AND fs >= 4 AND ms >= 4 THEN 'Cannot Lose Them'
               WHEN rs <= 2 AND fs <= 2 AND ms >= 3 THEN 'Hibernating'
               WHEN rs + fs + ms <= 6 THEN 'Lost'
               ELSE 'Need Attention'
           END AS rfm_segment
    FROM sc
)
