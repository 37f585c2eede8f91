SELECT i.line_no, i.product_id, warehouse_id, stock_on_hand, count(order_date) AS order_count,
       coalesce(sum(qty), 0)::BIGINT AS units_sold
FROM inventory i LEFT JOIN completed o ON o.product_id = i.product_id AND order_date >= last_restock_date
WHERE i.product_id IS NOT NULL AND last_restock_date IS NOT NULL
GROUP BY ALL
