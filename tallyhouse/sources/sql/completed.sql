-- Completed order lines with their day, month and value. "micros" is the exact value in millionths.
SELECT *,
       order_date::DATE AS order_day,
       strftime(order_date, '%Y-%m') AS order_month,
       qty * unit_price AS amount,
       qty * round(unit_price * 1000000)::HUGEINT AS micros,
       round_even(qty * unit_price * 100, 0) AS cents
FROM order_history
WHERE lower(order_status) = 'completed'
