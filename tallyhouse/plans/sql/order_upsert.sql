WITH winners AS (
    SELECT * FROM landed_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT order_id, order_date, user_id, order_status, product_id, qty, unit_price,
       CASE WHEN order_id IN (SELECT order_id FROM latest_orders) THEN 'replaced' ELSE 'inserted' END AS action
FROM winners
UNION ALL
SELECT order_id, order_date, user_id, order_status, product_id, qty, unit_price, 'kept'
FROM latest_orders ANTI JOIN winners USING (order_id)
