SELECT product_id, warehouse_id, product_name, category, stock_on_hand,
       CASE WHEN stock_on_hand > 50 THEN 'Warning' WHEN stock_on_hand > 10 THEN 'Low' ELSE 'Critical' END
           AS stock_status,
       file_day AS counted_on
FROM (
    SELECT * FROM inventory_history
    WHERE warehouse_id IS NOT NULL AND stock_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY file_day DESC, line_no DESC) = 1
) JOIN first_products USING (product_id)
WHERE stock_on_hand <= 100
