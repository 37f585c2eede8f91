SELECT category, order_day, revenue,
       sum(revenue) OVER (PARTITION BY category ORDER BY order_day ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY category, date_trunc('month', order_day) ORDER BY order_day) AS revenue_mtd,
       lag(revenue, 364) OVER (PARTITION BY category ORDER BY order_day) AS revenue_year_ago
FROM category_days
