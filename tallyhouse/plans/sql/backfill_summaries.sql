WITH totals AS (
    SELECT run_date, category, count(*) AS orders, coalesce(sum(round(order_total * 100)), 0) AS cents
    FROM landed_days
    GROUP BY ALL
),
days AS (
    SELECT run_date, sum(orders)::BIGINT AS total_orders, sum(cents) / 100 AS total_revenue,
           first(category ORDER BY cents DESC, category) FILTER (category IS NOT NULL) AS top_category
    FROM totals
    GROUP BY run_date
)
SELECT days.run_date, category, cents / 100 AS category_revenue, total_orders, total_revenue, top_category
FROM days LEFT JOIN totals ON totals.run_date = days.run_date AND category IS NOT NULL
