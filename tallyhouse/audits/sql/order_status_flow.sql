WITH kept AS (
    SELECT order_id, file_day, line_no, lower(order_status) AS status
    FROM order_history
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY file_day, line_no)
),
steps AS (
    SELECT lag(status) OVER arrival AS from_status, status AS to_status, file_day - lag(file_day) OVER arrival AS days
    FROM kept
    WINDOW arrival AS (PARTITION BY order_id ORDER BY file_day, line_no)
)
SELECT from_status, to_status, count(*) AS moves, avg(days) AS avg_days, max(days)::INT AS max_days
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
