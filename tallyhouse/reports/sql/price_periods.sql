WITH daily AS (
    SELECT product_id, order_date::DATE AS day, unit_price
    FROM order_history
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_price > 0
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY count(*) DESC, unit_price) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
              - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY day) AS island
    FROM daily
)
SELECT product_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) AS valid_to,
       unit_price, count(*) AS order_days
FROM islands
GROUP BY product_id, unit_price, island
