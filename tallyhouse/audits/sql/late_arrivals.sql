SELECT file_day, count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay = 0) AS on_time_rows,
       count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay IS NULL) AS undated_rows,
       max(delay)::INT AS max_delay_days, count(DISTINCT order_date::DATE) FILTER (delay > 0) AS days_restated
FROM (SELECT *, file_day - order_date::DATE AS delay FROM order_history)
GROUP BY file_day
