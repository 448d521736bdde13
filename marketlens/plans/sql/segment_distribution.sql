{rfm_base}
SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customer_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM rfm GROUP BY rfm_segment
