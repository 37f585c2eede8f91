WITH leaders AS (
    SELECT order_day, category, sum(amount) AS earned
    FROM completed JOIN products USING (product_id)
    GROUP BY order_day, category
    QUALIFY sum(micros) IS NOT DISTINCT FROM max(sum(micros)) OVER (PARTITION BY order_day)
)
SELECT order_day, category AS top_category, earned AS top_category_revenue, total_daily_revenue
FROM leaders
LEFT JOIN (SELECT order_day, sum(amount) AS total_daily_revenue FROM completed GROUP BY 1) USING (order_day)
