-- The line of each order that arrived last.
SELECT * FROM order_history
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_day DESC, line_no DESC) = 1
