SELECT CASE grouping(order_month, category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category'
            ELSE 'total' END AS level,
       order_month, category, count(*) AS order_count, coalesce(sum(qty), 0)::BIGINT AS units,
       coalesce(sum(amount), 0) AS revenue, count(DISTINCT user_id) AS buyers
FROM categorised
GROUP BY CUBE (order_month, category)
HAVING count(*) > 0
