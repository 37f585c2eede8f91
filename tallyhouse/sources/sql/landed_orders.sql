-- The good lines of the order files.
SELECT *, round_even(qty * unit_price * 100, 0) / 100 AS order_total
FROM (
    SELECT line_no, file_name,
           max(as_int) FILTER (column_name = 'order_id') AS order_id,
           max(as_date) AS order_date,
           max(as_int) FILTER (column_name = 'user_id') AS user_id,
           max(as_int) FILTER (column_name = 'product_id') AS product_id,
           max(as_int) FILTER (column_name = 'qty') AS qty,
           max(as_float) AS unit_price,
           max(as_str) AS order_status
    FROM landed_cells
    WHERE kind = 'orders'
    GROUP BY line_no, file_name
    HAVING NOT bool_or(malformed OR unreadable)
) JOIN landed_files USING (file_name)
