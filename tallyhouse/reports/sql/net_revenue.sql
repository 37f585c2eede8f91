WITH final_lines AS (
    SELECT file_day, line_no FROM latest_orders
    UNION SELECT file_day, line_no FROM order_history WHERE order_id IS NULL
),
marked AS (
    SELECT order_day, coalesce(cents, 0) AS cents,
           f.line_no IS NOT NULL AND row_number() OVER (PARTITION BY c.file_day, c.line_no) = 1 AS counts
    FROM completed c LEFT JOIN final_lines f ON f.file_day = c.file_day AND f.line_no = c.line_no
)
SELECT order_day, count(*) AS reported_orders, sum(cents) / 100 AS reported_revenue,
       count(*) FILTER (counts) AS net_orders, sum(if(counts, cents, 0)) / 100 AS net_revenue,
       sum(if(counts, 0, cents)) / 100 AS overstated_revenue
FROM marked
GROUP BY 1
