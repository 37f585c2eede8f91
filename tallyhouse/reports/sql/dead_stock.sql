SELECT product_id, category, total_stock, total_stock * price AS stock_value, last_sold
FROM (SELECT product_id, sum(stock_on_hand)::BIGINT AS total_stock FROM inventory GROUP BY 1)
LEFT JOIN (
    SELECT product_id, max(order_day) AS last_sold FROM completed WHERE order_day <= DATE '2025-10-22' GROUP BY 1
) USING (product_id)
LEFT JOIN first_products USING (product_id)
WHERE product_id IS NOT NULL AND total_stock > 0 AND (last_sold IS NULL OR DATE '2025-10-22' - last_sold >= 90)
