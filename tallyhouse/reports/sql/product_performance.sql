SELECT product_id, product_name, category, sum(qty)::BIGINT AS total_units_sold, sum(qty * unit_price) AS total_revenue,
       ((200 * count(*) FILTER (lower(order_status) = 'cancelled') + count(*)) // (2 * count(*))) / 100 AS return_rate
FROM order_history JOIN products USING (product_id)
GROUP BY ALL
