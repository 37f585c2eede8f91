WITH counts AS (
    SELECT product_id, warehouse_id, file_day AS counted_on, arg_max(stock_on_hand, line_no) AS stock,
           lead(file_day, 1, DATE '9999-12-31')
               OVER (PARTITION BY product_id, warehouse_id ORDER BY file_day) AS recounted_on
    FROM inventory_history
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock_on_hand IS NOT NULL
    GROUP BY product_id, warehouse_id, file_day
)
SELECT file_day, line_no, order_id, o.product_id, order_day, count(stock) AS warehouse_count,
       sum(stock)::BIGINT AS stock_then
FROM (SELECT DISTINCT file_day, line_no, order_id, product_id, order_day FROM completed) o
LEFT JOIN counts ON counts.product_id = o.product_id AND counted_on <= order_day AND order_day < recounted_on
GROUP BY ALL
