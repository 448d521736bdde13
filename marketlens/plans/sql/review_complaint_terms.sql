WITH p AS (SELECT product_id, min(product_category_name) AS native FROM products GROUP BY product_id),
c AS (SELECT DISTINCT i.order_id, coalesce(t.product_category_name_english, p.native, 'unknown') AS category
      FROM order_items i LEFT JOIN p ON p.product_id = i.product_id LEFT JOIN category_translation t ON t.product_category_name = p.native),
r AS (SELECT row_number() OVER () AS id, order_id, review_score IN (1, 2) AS bad, regexp_extract_all(review_comment_message, '\p{L}[\p{L}\p{M}]*') AS words
      FROM order_reviews),
x AS (SELECT r.id, r.bad, r.words, coalesce(c.category, 'unknown') AS category FROM r LEFT JOIN c ON c.order_id = r.order_id WHERE len(r.words) > 0),
n AS (SELECT category, count(*) FILTER (bad) AS all_bad, count(*) FILTER (NOT bad) AS all_other FROM x GROUP BY category),
w AS (SELECT DISTINCT id, bad, category, lower(unnest(words)) AS word FROM x),
k AS (SELECT category, word, count(*) FILTER (bad) AS b, count(*) FILTER (NOT bad) AS o FROM w GROUP BY category, word)
SELECT k.category, word, b AS bad_reviews, o AS other_reviews, (b + 0.5) * (all_other - o + 0.5) / ((all_bad - b + 0.5) * (o + 0.5)) AS odds_ratio
FROM k JOIN n ON n.category = k.category WHERE b > 0
