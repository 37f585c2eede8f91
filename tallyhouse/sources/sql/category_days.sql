-- Revenue for every category and every calendar day between the first and the last sale.
WITH dated AS (SELECT * FROM categorised WHERE order_day IS NOT NULL),
grid AS (
    SELECT category,
           unnest((SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM dated))::DATE AS day
    FROM (SELECT DISTINCT category FROM dated)
)
SELECT grid.category, day AS order_day, coalesce(sum(amount), 0) AS revenue, coalesce(sum(micros), 0) AS micros
FROM grid LEFT JOIN dated ON order_day = day AND dated.category IS NOT DISTINCT FROM grid.category
GROUP BY 1, 2
