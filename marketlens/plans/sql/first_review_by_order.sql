SELECT order_id, CAST(review_score AS INTEGER) AS review_score FROM (
    SELECT order_id, review_score,
           row_number() OVER (PARTITION BY order_id ORDER BY ts IS NULL, ts, review_id, review_score) AS rn
    FROM (SELECT *, try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS ts FROM order_reviews)
) WHERE rn = 1
