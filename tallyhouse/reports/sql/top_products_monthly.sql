WITH ranked AS (
    SELECT date_trunc('month', order_day) AS month, category, product_id, coalesce(sum(micros), 0) AS earned,
           rank() OVER (PARTITION BY month, category ORDER BY earned DESC)::INT AS place
    FROM categorised
    WHERE product_id IS NOT NULL AND order_day IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT strftime(now.month, '%Y-%m') AS order_month, now.category, now.product_id, now.earned / 1e6 AS revenue,
       now.place AS revenue_rank, earlier.place AS previous_rank
FROM ranked now
LEFT JOIN ranked earlier ON earlier.product_id = now.product_id AND earlier.month = now.month - INTERVAL 1 MONTH
WHERE now.place <= 10
