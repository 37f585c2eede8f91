SELECT order_month, category, count(*) AS order_count, count(*) FILTER (unit_price < price) AS discounted_orders,
       sum(qty * price) AS list_value, sum(amount) AS revenue, revenue / list_value AS paid_share
FROM categorised
WHERE qty > 0 AND price > 0 AND unit_price IS NOT NULL AND order_date IS NOT NULL
GROUP BY order_month, category
