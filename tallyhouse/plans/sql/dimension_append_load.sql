SELECT product_id, count(*) FILTER (listed) AS product_rows, count(*) FILTER (NOT listed) AS inventory_rows,
       max(price) AS max_price, sum(stock)::BIGINT AS total_stock
FROM (
    SELECT product_id, true AS listed, price, NULL::BIGINT AS stock FROM products
    UNION ALL SELECT product_id, true, price, NULL FROM landed_products
    UNION ALL SELECT product_id, false, NULL, stock_on_hand FROM inventory
    UNION ALL SELECT product_id, false, NULL, stock_on_hand FROM landed_inventory
)
GROUP BY product_id
