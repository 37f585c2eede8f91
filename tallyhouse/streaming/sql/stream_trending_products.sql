SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY sum(qty) DESC, product_id)::INT AS units_rank,
       product_id, sum(qty)::BIGINT AS units
FROM (
    SELECT order_day - unnest(range(7))::INT AS window_start, product_id, qty
    FROM completed
    WHERE qty > 0 AND product_id IS NOT NULL AND file_day - order_day <= 3
)
GROUP BY window_start, product_id
QUALIFY units_rank <= 10
