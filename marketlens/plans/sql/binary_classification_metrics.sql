WITH f AS ({fact_orders}),
d AS (
    SELECT * FROM f
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
),
b AS (SELECT max(order_purchase_timestamp) AS e, max(order_purchase_timestamp) - INTERVAL 90 DAY AS s FROM d),
per AS (
    SELECT customer_unique_id,
           CAST(floor((epoch(any_value(b.s)) - epoch(max(order_purchase_timestamp) FILTER (WHERE order_purchase_timestamp < b.s))) / 86400) AS DOUBLE) AS rec,
           count(*) FILTER (WHERE order_purchase_timestamp < b.s) AS nobs,
           CASE WHEN count(*) FILTER (WHERE order_purchase_timestamp >= b.s AND order_purchase_timestamp <= b.e) > 0 THEN 0 ELSE 1 END AS label
    FROM d CROSS JOIN b GROUP BY customer_unique_id
),
sc AS (SELECT label, rec / (rec + 90.0) AS score FROM per WHERE nobs > 0),
tot AS (SELECT count(*) AS n, sum(label) AS p FROM sc),
pairs AS (
    SELECT sum(CASE WHEN a.score > b2.score THEN 1.0 WHEN a.score = b2.score THEN 0.5 ELSE 0.0 END) AS wins
    FROM sc a JOIN sc b2 ON a.label = 1 AND b2.label = 0
),
g AS (SELECT score, sum(label) AS pos, count(*) AS cnt FROM sc GROUP BY score),
cum AS (
    SELECT score, pos,
           sum(cnt) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt_ge,
           sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_ge
    FROM g
),
ap AS (SELECT sum(pos * tp_ge / cnt_ge) AS s FROM cum WHERE pos > 0),
cm AS (
    SELECT sum(CASE WHEN label = 1 AND score > 0.5 THEN 1 ELSE 0 END) AS tp,
           sum(CASE WHEN label = 0 AND score > 0.5 THEN 1 ELSE 0 END) AS fp,
           sum(CASE WHEN label = 1 AND score <= 0.5 THEN 1 ELSE 0 END) AS fn,
           sum(CASE WHEN label = 0 AND score <= 0.5 THEN 1 ELSE 0 END) AS tn
    FROM sc
),
f1 AS (
    SELECT cm.*,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
    FROM cm
)
SELECT CAST(n AS BIGINT) AS n, CAST(p AS BIGINT) AS positives,
       CASE WHEN p > 0 AND n - p > 0 THEN round(wins / (p * (n - p)), 4) END AS roc_auc,
       CASE WHEN p > 0 THEN round(ap.s / p, 4) END AS average_precision,
       round(((CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) * p
            + (CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END) * (n - p)) / n, 4) AS f1_weighted,
       round((tp + tn) / n, 4) AS accuracy
FROM tot CROSS JOIN pairs CROSS JOIN ap CROSS JOIN f1
