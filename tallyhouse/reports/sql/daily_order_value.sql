SELECT order_day, count(*) AS order_count, count(DISTINCT user_id) AS buyers, sum(cents / 100) AS total_revenue,
       avg(cents / 100) AS avg_order_value
FROM completed
GROUP BY order_day
