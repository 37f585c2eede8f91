WITH visits AS (
    SELECT *, lag(month) OVER months AS earlier, lead(month) OVER months AS later
    FROM (SELECT DISTINCT user_id, date_trunc('month', order_day) AS month FROM purchases)
    WINDOW months AS (PARTITION BY user_id ORDER BY month)
),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM visits)
SELECT strftime(month, '%Y-%m') AS order_month, count(user_id) AS active_users,
       count(user_id) FILTER (earlier IS NULL) AS new_users,
       count(*) FILTER (earlier = month - INTERVAL 1 MONTH) AS retained_users,
       count(*) FILTER (earlier < month - INTERVAL 1 MONTH) AS returned_users,
       (SELECT count(*) FROM visits v
        WHERE v.month = calendar.month - INTERVAL 1 MONTH AND v.later IS DISTINCT FROM calendar.month) AS lapsed_users
FROM calendar LEFT JOIN visits USING (month)
GROUP BY calendar.month
