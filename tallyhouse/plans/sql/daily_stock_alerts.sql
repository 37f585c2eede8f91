SELECT product_id, product_name, category, warehouse_id, stock_on_hand,
       CASE WHEN stock_on_hand > 50 THEN 'Warning' WHEN stock_on_hand > 10 THEN 'Low' ELSE 'Critical' END
           AS stock_status
FROM landed_inventory JOIN landed_products USING (product_id)
WHERE stock_on_hand <= 100 AND EXISTS (SELECT 1 FROM landed_days WHERE run_date = DATE '2025-10-23')
