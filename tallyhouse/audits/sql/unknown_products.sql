SELECT * FROM (
    SELECT product_id,
           EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id) AS in_products,
           EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = o.product_id) AS in_inventory,
           count(*) AS order_rows,
           coalesce(sum(qty * unit_price) FILTER (lower(order_status) = 'completed'), 0) AS completed_revenue,
           min(file_day) AS first_seen, max(file_day) AS last_seen
    FROM order_history o
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
WHERE NOT (in_products AND in_inventory)
