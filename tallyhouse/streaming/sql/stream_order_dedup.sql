SELECT DISTINCT order_id, order_date, user_id, order_status, product_id, qty, unit_price
FROM order_history
WHERE order_id IS NOT NULL
