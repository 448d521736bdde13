{rfm_base}
, g AS (
    SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customer_count, avg(recency_days) AS avg_recency_days,
           avg(frequency) AS avg_frequency, avg(monetary_brl) AS avg_monetary_brl, avg(rfm_score) AS avg_rfm_score
    FROM rfm GROUP BY rfm_segment
)
SELECT rfm_segment, customer_count, avg_recency_days, avg_frequency, avg_monetary_brl, avg_rfm_score,
       round(100.0 * customer_count / sum(customer_count) OVER (), 1) AS pct,
       CAST(row_number() OVER (ORDER BY avg_rfm_score DESC, rfm_segment) AS INTEGER) AS position
FROM g
