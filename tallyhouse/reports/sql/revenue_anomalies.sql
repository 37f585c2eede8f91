SELECT category, order_day, micros / 1e6 AS revenue, usual / 1e6 AS baseline,
       CASE WHEN micros > usual THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT *, median(micros::DOUBLE) OVER weeks AS usual, count(*) OVER weeks AS known
    FROM category_days
    WINDOW weeks AS (PARTITION BY category, dayofweek(order_day) ORDER BY order_day
                     ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
WHERE known = 8 AND usual > 0 AND (micros > 2 * usual OR micros < usual / 2)
