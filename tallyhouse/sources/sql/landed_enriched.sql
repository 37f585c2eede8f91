-- Completed lines of the order files, each with its product's first catalog and inventory line.
SELECT order_id, order_date, user_id, order_status, o.product_id, product_name, category, qty::DOUBLE AS qty,
       unit_price, order_total, stock_on_hand, file_name AS _source, o.line_no
FROM landed_orders o
LEFT JOIN landed_products p ON p.product_id IS NOT DISTINCT FROM o.product_id AND p.is_first
LEFT JOIN landed_inventory i ON i.product_id IS NOT DISTINCT FROM o.product_id AND i.is_first
WHERE lower(order_status) = 'completed'
