SELECT order_day, sum(orders)::BIGINT AS total_orders, sum(billed) / 100 AS total_revenue,
       first(category ORDER BY billed DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM (SELECT order_day, category, count(*) AS orders, coalesce(sum(cents), 0) AS billed FROM categorised GROUP BY ALL)
WHERE order_day IS NOT NULL
GROUP BY order_day
