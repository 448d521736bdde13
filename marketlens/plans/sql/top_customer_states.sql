WITH c AS (SELECT upper(trim(customer_state)) AS state, count(*) AS n FROM shop_customers GROUP BY 1)
SELECT state, CAST(n AS BIGINT) AS row_count, CAST(row_number() OVER (ORDER BY n DESC, state) AS INTEGER) AS rank
FROM c ORDER BY n DESC, state LIMIT 10
