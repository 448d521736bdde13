WITH d AS (
    SELECT date, max(sessions) AS sessions, max(product_views) AS product_views, max(add_to_cart) AS add_to_cart,
           max(checkout_started) AS checkout_started, max(purchases) AS purchases
    FROM funnel_days GROUP BY date
)
SELECT date, sessions, product_views, add_to_cart, checkout_started, purchases,
       add_to_cart - purchases AS cart_abandonment,
       CASE WHEN coalesce(add_to_cart, 0) = 0 THEN 0.0 ELSE round((add_to_cart - purchases) / add_to_cart, 4) END AS cart_abandonment_rate,
       CASE WHEN coalesce(sessions, 0) = 0 THEN 0.0 ELSE round(purchases / sessions, 4) END AS session_conversion_rate
FROM d
