SELECT order_day, count(*) AS order_count, sum(coalesce(amount, 0)) AS revenue,
       sum(coalesce(amount, 0)) FILTER (file_day <= DATE '2025-09-30') AS revenue_before,
       bool_or(file_day > DATE '2025-09-30') AS refreshed
FROM completed
WHERE order_day IS NOT NULL
GROUP BY order_day
