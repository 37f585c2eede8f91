WITH lines AS (SELECT *, file_day > DATE '2025-09-30' AS is_later FROM order_history WHERE order_id IS NOT NULL),
product_keys AS (
    SELECT product_id, row_number() OVER (ORDER BY min(is_later), product_id) AS product_key
    FROM (SELECT product_id, is_later FROM lines UNION ALL SELECT product_id, false FROM products)
    WHERE product_id IS NOT NULL
    GROUP BY 1
),
customer_keys AS (
    SELECT user_id, row_number() OVER (ORDER BY min(is_later), user_id) AS customer_key
    FROM lines
    WHERE user_id IS NOT NULL
    GROUP BY 1
)
SELECT order_id, coalesce(strftime(order_date, '%Y%m%d')::INT, 0) AS date_key, coalesce(product_key, 0) AS product_key,
       coalesce(customer_key, 0) AS customer_key, product_id, user_id, category, order_status, qty, unit_price
FROM latest_orders
LEFT JOIN product_keys USING (product_id)
LEFT JOIN customer_keys USING (user_id)
LEFT JOIN first_products USING (product_id)
