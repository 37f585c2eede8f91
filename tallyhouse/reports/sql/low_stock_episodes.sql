WITH counts AS (
    SELECT product_id, warehouse_id, file_day, arg_max(stock_on_hand, line_no) AS stock
    FROM inventory_history
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock_on_hand IS NOT NULL
    GROUP BY ALL
),
outlook AS (
    SELECT *, min(file_day) FILTER (stock > 100)
              OVER (PARTITION BY product_id, warehouse_id ORDER BY file_day DESC) AS recovered
    FROM counts
)
SELECT product_id, warehouse_id, min(file_day) AS started, recovered, count(*) AS low_counts,
       min(stock) AS lowest_stock,
       CASE WHEN min(stock) > 50 THEN 'Warning' WHEN min(stock) > 10 THEN 'Low' ELSE 'Critical' END AS worst_status
FROM outlook
WHERE stock <= 100
GROUP BY product_id, warehouse_id, recovered
