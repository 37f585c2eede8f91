WITH calendar AS (
    SELECT unnest(generate_series(DATE '2025-10-23', max(file_day), INTERVAL 1 DAY))::DATE AS day FROM landed_files
)
SELECT day AS run_date, strftime(day, 'orders_%Y%m%d') AS table_name, count(stored.run_date) AS row_count,
       count(stored.run_date) > 0 AS has_orders
FROM calendar LEFT JOIN landed_days stored ON stored.run_date = day
GROUP BY day
