-- The good lines of products.csv.
SELECT *, line_no = min(line_no) OVER (PARTITION BY product_id) AS is_first
FROM (
    SELECT line_no, max(as_int) AS product_id,
           max(as_str) FILTER (column_name = 'product_name') AS product_name,
           max(as_str) FILTER (column_name = 'category') AS category,
           max(as_float) AS price
    FROM landed_cells
    WHERE kind = 'products'
    GROUP BY line_no
    HAVING NOT bool_or(malformed OR unreadable)
)
