WITH categories AS (SELECT product_id, category FROM landed_products WHERE is_first),
listed AS (
    SELECT c.category, count(DISTINCT product_id) AS product_count
    FROM landed_products LEFT JOIN categories c USING (product_id)
    GROUP BY 1
),
ordered AS (
    SELECT category, count(*) AS order_count, count(*) FILTER (status = 'cancelled') AS cancelled_orders,
           sum(qty) FILTER (status = 'completed') AS units_sold,
           sum(qty * round(unit_price * 1000000)::HUGEINT) FILTER (status = 'completed') / 1e6 AS revenue,
           count(DISTINCT user_id) FILTER (status = 'completed') AS buyers
    FROM (SELECT *, lower(order_status) AS status FROM landed_orders WHERE file_day IS NOT NULL)
    LEFT JOIN categories USING (product_id)
    GROUP BY 1
),
stocked AS (
    SELECT category, sum(stock_on_hand) AS total_stock FROM landed_inventory LEFT JOIN categories USING (product_id)
    GROUP BY 1
)
SELECT category, coalesce(max(product_count), 0) AS product_count, coalesce(max(order_count), 0) AS order_count,
       coalesce(max(cancelled_orders), 0) AS cancelled_orders, coalesce(max(units_sold), 0)::BIGINT AS units_sold,
       coalesce(max(revenue), 0) AS revenue, coalesce(max(buyers), 0) AS buyers,
       coalesce(max(total_stock), 0)::BIGINT AS total_stock
FROM (FROM listed UNION ALL BY NAME FROM ordered UNION ALL BY NAME FROM stocked)
GROUP BY 1
