SELECT order_id, o.product_id, warehouse_id, c.file_day AS counted_on, min(stock_on_hand) AS lowest_stock
FROM order_history o
JOIN inventory_history c ON c.product_id = o.product_id AND order_date::DATE - c.file_day BETWEEN 0 AND 2
WHERE order_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock_on_hand <= 10
GROUP BY ALL
