SELECT product_id, product_name, category, stock_on_hand
FROM inventory JOIN products USING (product_id)
WHERE stock_on_hand < 100
