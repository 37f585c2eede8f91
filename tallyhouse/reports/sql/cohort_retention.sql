WITH visits AS (
    SELECT DISTINCT user_id, strftime(order_date, '%Y-%m') AS order_month,
           min(order_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM order_history
    WHERE user_id IS NOT NULL
)
SELECT *, ((200 * user_count + cohort_size) // (2 * cohort_size)) / 100 AS retention_rate
FROM (SELECT cohort_month, order_month, count(*) AS user_count FROM visits GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_month)
