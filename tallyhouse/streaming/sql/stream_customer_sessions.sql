WITH placed AS (SELECT * FROM order_history WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
pauses AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS pause
    FROM (SELECT DISTINCT user_id, order_date FROM placed)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY order_date) AS visit
    FROM pauses
)
SELECT user_id, min(order_date) AS session_start, max(order_date) AS session_end,
       count(DISTINCT order_date) AS checkouts, count(DISTINCT order_id) AS order_count
FROM placed JOIN numbered USING (user_id, order_date)
GROUP BY user_id, visit
