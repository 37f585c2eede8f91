SELECT line_no, file_day, order_id, order_date, user_id, product_id, qty, unit_price, order_status
FROM landed_orders
WHERE file_day IS NOT NULL
