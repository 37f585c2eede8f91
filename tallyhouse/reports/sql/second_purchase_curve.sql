WITH buyers AS (
    SELECT list_sort(list(DISTINCT order_day)) AS days, max(max(order_day)) OVER () AS latest
    FROM purchases
    GROUP BY user_id
),
waits AS (
    SELECT (coalesce(days[2], latest) - days[1])::INT AS wait_days,
           sum(count(*)) OVER (ORDER BY wait_days DESC)::BIGINT AS at_risk,
           count(days[2]) AS repurchased, count(*) - count(days[2]) AS censored
    FROM buyers
    GROUP BY 1
)
SELECT *, product(1 - repurchased / at_risk) OVER (ORDER BY wait_days) AS not_yet_share FROM waits
