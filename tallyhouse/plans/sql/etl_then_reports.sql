SELECT product_id, product_name, category, sum(qty)::BIGINT AS total_units_sold,
       sum(qty * unit_price) AS total_revenue, 0::DOUBLE AS return_rate
FROM landed_orders JOIN landed_products USING (product_id)
WHERE lower(order_status) = 'completed'
GROUP BY product_id, product_name, category
