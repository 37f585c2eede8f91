WITH days AS (
    SELECT name_date AS run_date, count(*) AS deliveries, last(file_name ORDER BY landed_at, file_name) AS source_file
    FROM landed_files
    WHERE regexp_full_match(file_name, 'orders_[0-9]{8}(_resend.*)?\.csv') AND name_date IS NOT NULL
    GROUP BY name_date
)
SELECT run_date, deliveries, source_file, count(line_no) AS row_count, coalesce(sum(qty * unit_price), 0) AS revenue
FROM days LEFT JOIN landed_orders ON file_name = source_file AND lower(order_status) = 'completed'
GROUP BY ALL
