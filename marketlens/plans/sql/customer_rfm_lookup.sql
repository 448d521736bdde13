{rfm_base}
, ids AS (
    SELECT DISTINCT customer_unique_id FROM shop_customers WHERE customer_unique_id LIKE '0%'
    UNION SELECT 'no-such-person'
)
SELECT ids.customer_unique_id, rfm.frequency, rfm.monetary_brl, rfm.recency_days, rfm.snapshot_date,
       rfm.recency_score, rfm.frequency_score, rfm.monetary_score, rfm.rfm_score, rfm.rfm_segment,
       rfm.customer_unique_id IS NOT NULL AS found
FROM ids LEFT JOIN rfm ON ids.customer_unique_id = rfm.customer_unique_id
