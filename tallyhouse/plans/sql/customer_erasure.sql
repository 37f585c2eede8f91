WITH marked AS (
    SELECT *, user_id IS NOT NULL AND DATE '2025-10-22' - max(file_day) OVER (PARTITION BY user_id) > 365 AS expired
    FROM order_history
)
SELECT file_day, count(*) AS row_count, count(*) FILTER (expired) AS erased_rows,
       count(*) FILTER (expired OR user_id IS NULL) AS anonymous_rows,
       count(DISTINCT user_id) FILTER (NOT expired) AS users_left,
       coalesce(sum(qty * round(unit_price * 1000000)::HUGEINT) FILTER (lower(order_status) = 'completed'), 0) / 1e6
           AS revenue
FROM marked
GROUP BY 1
