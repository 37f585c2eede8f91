SELECT product_id, line_no, warehouse_id, stock_on_hand, last_restock_date,
       count(*) OVER others + 1 AS row_count, coalesce(sum(stock_on_hand) OVER others, 0)::BIGINT AS hidden_stock
FROM inventory
WINDOW others AS (PARTITION BY product_id ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
