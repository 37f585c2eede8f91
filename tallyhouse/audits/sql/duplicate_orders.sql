SELECT order_id, count(*) AS row_count, count(DISTINCT (file_day, line_no)) AS source_lines,
       count(DISTINCT (order_date, user_id, lower(order_status), product_id, qty, unit_price)) AS version_count,
       CASE WHEN version_count > 1 THEN 'changed' WHEN source_lines > 1 THEN 'resent' ELSE 'reimported' END AS cause
FROM order_history
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
