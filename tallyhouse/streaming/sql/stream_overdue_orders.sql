SELECT *, (coalesce(settled_on, (SELECT max(file_day) FROM order_history)) - pending_since)::INT AS days_open
FROM (
    SELECT order_id, min(file_day) FILTER (lower(order_status) = 'pending') AS pending_since,
           min(file_day) FILTER (lower(order_status) IN ('completed', 'cancelled')) AS settled_on
    FROM order_history
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE coalesce(settled_on, (SELECT max(file_day) FROM order_history)) - pending_since > 7
