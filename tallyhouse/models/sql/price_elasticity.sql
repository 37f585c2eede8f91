SELECT product_id, count(*) AS week_count,
       if(abs(regr_slope(ln(units), ln(price))) <= 1e-9, 0, regr_slope(ln(units), ln(price))) AS elasticity
FROM (
    SELECT product_id, sum(qty) AS units, sum(amount) / sum(qty) AS price
    FROM completed
    WHERE qty > 0 AND unit_price > 0 AND product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, date_trunc('week', order_day)
)
GROUP BY product_id
HAVING count(*) >= 8 AND max(price) > 1.01 * min(price)
