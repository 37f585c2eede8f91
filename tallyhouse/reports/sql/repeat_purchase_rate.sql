SELECT cohort_month, count(*) AS buyers, count(*) FILTER (orders > 1) AS repeat_buyers,
       count(*) FILTER (days > 1) AS returning_buyers, repeat_buyers / buyers AS repeat_rate,
       returning_buyers / buyers AS returning_rate
FROM (
    SELECT min(order_month) AS cohort_month, count(DISTINCT order_id) AS orders, count(DISTINCT order_day) AS days
    FROM purchases
    GROUP BY user_id
)
GROUP BY cohort_month
