WITH delivered AS (SELECT file_name, count(*) AS lines FROM landed_records GROUP BY 1),
kept AS (
    SELECT file_name, count(*) AS valid, count(*) FILTER (is_in_range) AS in_range,
           count(*) FILTER (is_in_range AND is_completed) AS loaded,
           sum(order_total) FILTER (is_in_range AND is_completed) AS revenue
    FROM (SELECT *, order_date >= DATE '2025-10-23' AS is_in_range, lower(order_status) = 'completed' AS is_completed
          FROM landed_orders)
    GROUP BY 1
)
SELECT file_name, coalesce(lines, 0) AS line_count, line_count - coalesce(valid, 0) AS bad_lines,
       coalesce(valid - in_range, 0) AS out_of_range_lines, coalesce(in_range - loaded, 0) AS not_completed_lines,
       coalesce(loaded, 0) AS loaded_lines, coalesce(revenue, 0) AS loaded_revenue
FROM landed_files LEFT JOIN delivered USING (file_name) LEFT JOIN kept USING (file_name)
WHERE kind = 'orders' AND (digits = '' OR name_date >= DATE '2025-10-23')
