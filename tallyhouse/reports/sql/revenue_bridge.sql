WITH monthly AS (
    SELECT product_id, date_trunc('month', order_day)::DATE AS month, sum(qty) AS units, sum(amount) AS revenue
    FROM completed
    WHERE qty > 0 AND amount IS NOT NULL AND product_id IS NOT NULL AND order_day IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT * FROM monthly
    FULL JOIN (SELECT product_id, (month + INTERVAL 1 MONTH)::DATE AS month, units AS old_units, revenue AS old_revenue
               FROM monthly) USING (product_id, month)
)
SELECT strftime(month, '%Y-%m') AS order_month, category,
       coalesce(sum(old_revenue), 0) AS revenue_before,
       coalesce(sum((units - old_units) * (old_revenue / old_units)), 0) AS volume_effect,
       coalesce(sum(revenue - units * (old_revenue / old_units)), 0) AS price_effect,
       coalesce(sum(revenue) FILTER (old_units IS NULL), 0) AS gained_products_effect,
       coalesce(sum(-old_revenue) FILTER (units IS NULL), 0) AS lost_products_effect,
       coalesce(sum(revenue), 0) AS revenue
FROM paired LEFT JOIN first_products USING (product_id)
WHERE month > (SELECT min(month) FROM monthly) AND month <= (SELECT max(month) FROM monthly)
GROUP BY 1, 2
