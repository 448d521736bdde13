{rfm_base}
SELECT * FROM rfm
