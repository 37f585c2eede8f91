-- The good lines of inventory.csv.
SELECT *, line_no = min(line_no) OVER (PARTITION BY product_id) AS is_first
FROM (
    SELECT line_no, max(as_int) FILTER (column_name = 'product_id') AS product_id,
           max(as_str) AS warehouse_id,
           max(as_int) FILTER (column_name = 'stock_on_hand') AS stock_on_hand,
           max(as_date) AS last_restock_date
    FROM landed_cells
    WHERE kind = 'inventory'
    GROUP BY line_no
    HAVING NOT bool_or(malformed OR unreadable)
)
