WITH marked AS (
    SELECT *, file_day < DATE '2025-10-01' AS closed,
           NOT closed OR row_number() OVER (PARTITION BY file_day, line_no) = 1 AS stays
    FROM order_history
)
SELECT file_day, CASE WHEN closed THEN strftime(file_day, '%Y-%m') ELSE file_day::VARCHAR END AS stored_in,
       count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       coalesce(sum(qty * round(unit_price * 1000000)::HUGEINT) FILTER (stays AND lower(order_status) = 'completed'), 0)
           / 1e6 AS revenue
FROM marked
GROUP BY 1, 2
