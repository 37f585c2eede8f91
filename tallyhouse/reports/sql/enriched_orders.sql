SELECT order_id, order_date, user_id, order_status, o.product_id, product_name, category, qty::DOUBLE AS qty,
       unit_price, cents / 100 AS order_total, stock_on_hand, file_day, o.line_no
FROM completed o
LEFT JOIN first_products p ON p.product_id IS NOT DISTINCT FROM o.product_id
LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM inventory ORDER BY line_no) i
       ON i.product_id IS NOT DISTINCT FROM o.product_id
