WITH sales AS (
    SELECT category, order_day AS day, qty FROM categorised
    WHERE qty > 0 AND product_id IS NOT NULL AND order_day IS NOT NULL
),
last_of_day AS (
    SELECT * FROM inventory_history
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id, file_day ORDER BY line_no DESC) = 1
),
counts AS (
    SELECT category, file_day AS day, stock_on_hand, row_number() OVER visits = 1 AS is_first,
           lead(file_day, 1, DATE '9999-12-31') OVER visits AS recounted_on
    FROM last_of_day LEFT JOIN first_products USING (product_id)
    WINDOW visits AS (PARTITION BY product_id, warehouse_id ORDER BY file_day)
),
seen AS (SELECT category, day FROM sales UNION SELECT category, day FROM counts),
grid AS (
    SELECT category, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM seen))::DATE AS day
    FROM (SELECT DISTINCT category FROM seen)
),
daily AS (
    SELECT *,
           (SELECT coalesce(sum(qty), 0) FROM sales s
            WHERE s.category IS NOT DISTINCT FROM g.category AND s.day = g.day) AS units,
           (SELECT coalesce(sum(stock_on_hand), 0) FROM counts c
            WHERE c.category IS NOT DISTINCT FROM g.category
              AND (is_first OR c.day <= g.day) AND g.day < c.recounted_on) AS stock,
           (SELECT avg((c.day <= g.day)::INT) FROM counts c
            WHERE c.category IS NOT DISTINCT FROM g.category AND is_first) AS counted
    FROM grid g
)
SELECT strftime(day, '%Y-%m') AS order_month, category, sum(units)::BIGINT AS units_sold, avg(stock) AS mean_stock,
       CASE WHEN mean_stock > 0 THEN units_sold / mean_stock END AS turnover,
       CASE WHEN mean_stock > 0 AND units_sold > 0 THEN mean_stock * count(*) / units_sold END AS days_of_stock,
       avg(counted) AS counted_share
FROM daily
GROUP BY 1, 2
