SELECT table_name, source_file, count(*) AS row_count, sum(amount) AS value_sum
FROM (
    SELECT 'products' AS table_name, 'products.csv' AS source_file, price AS amount FROM landed_products
    UNION ALL SELECT 'inventory', 'inventory.csv', stock_on_hand FROM landed_inventory
    UNION ALL SELECT 'orders', _source, order_total FROM landed_enriched WHERE _source GLOB 'orders_2025*.csv'
)
GROUP BY ALL
