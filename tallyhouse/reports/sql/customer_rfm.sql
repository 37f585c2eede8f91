SELECT user_id, cohort_month, recency_days, order_days, spent / 1e6 AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT user_id, min(order_month) AS cohort_month,
           (max(max(order_day)) OVER () - max(order_day))::INT AS recency_days,
           count(DISTINCT order_day) AS order_days, coalesce(sum(micros), 0) AS spent
    FROM purchases
    GROUP BY user_id
)
