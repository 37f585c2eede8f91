-- Completed lines of the daily files, repeated for every catalog and inventory line of their product.
SELECT file_day AS run_date, order_id, order_date, user_id, order_status, o.product_id, qty, unit_price, order_total,
       product_name, category, price, stock_on_hand
FROM landed_orders o
LEFT JOIN landed_products p ON p.product_id IS NOT DISTINCT FROM o.product_id
LEFT JOIN landed_inventory i ON i.product_id IS NOT DISTINCT FROM o.product_id
WHERE lower(order_status) = 'completed' AND file_day >= DATE '2025-10-23'
