{rfm_base}
SELECT *, CAST(row_number() OVER (ORDER BY rfm_score DESC, monetary_brl DESC, customer_unique_id) AS INTEGER) AS position
FROM rfm ORDER BY rfm_score DESC, monetary_brl DESC, customer_unique_id LIMIT 100
