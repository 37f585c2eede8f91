SELECT run_date, count(*) AS total_orders, coalesce(sum(order_total), 0) AS total_revenue,
       (SELECT category FROM landed_days
        WHERE run_date = DATE '2025-10-23' AND category IS NOT NULL
        GROUP BY category
        ORDER BY coalesce(sum(round(order_total * 100)), 0) DESC, category
        LIMIT 1) AS top_category,
       (SELECT count(*) FROM landed_inventory JOIN landed_products USING (product_id)
        WHERE stock_on_hand <= 100) AS alert_count
FROM landed_days
WHERE run_date = DATE '2025-10-23'
GROUP BY run_date
