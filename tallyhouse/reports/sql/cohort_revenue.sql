WITH aged AS (
    SELECT *, date_trunc('month', min(order_day) OVER (PARTITION BY user_id)) AS cohort,
           datediff('month', cohort, order_day) AS age, max(order_day) OVER () AS latest
    FROM purchases
),
grid AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size,
           unnest(range(datediff('month', cohort, max(latest)) + 1)) AS age
    FROM aged
    GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, age::INT AS months_since, cohort_size,
       coalesce(sum(amount), 0) AS revenue,
       sum(coalesce(sum(amount), 0)) OVER (PARTITION BY cohort ORDER BY age) / cohort_size AS cumulative_per_user
FROM grid LEFT JOIN aged USING (cohort, age)
GROUP BY cohort, age, cohort_size
