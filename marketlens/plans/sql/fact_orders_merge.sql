WITH f AS ({fact_orders})
SELECT order_id, order_status, total_payment_brl, is_late_delivery, review_score, item_count FROM f
