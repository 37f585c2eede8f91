SELECT order_day, category, sum(amount) AS revenue,
       rank() OVER (PARTITION BY order_day ORDER BY sum(micros) DESC NULLS LAST)::INT AS revenue_rank
FROM completed JOIN products USING (product_id)
GROUP BY order_day, category
