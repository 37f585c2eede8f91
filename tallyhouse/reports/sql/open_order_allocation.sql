WITH wanted AS (
    SELECT order_id, product_id, qty,
           sum(qty) OVER (PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id) AS wanted_through
    FROM latest_orders
    WHERE lower(order_status) = 'pending' AND product_id IS NOT NULL AND qty > 0
),
held AS (
    SELECT *, sum(stock_on_hand)
              OVER (PARTITION BY product_id ORDER BY last_restock_date NULLS LAST, line_no) AS held_through
    FROM inventory
    WHERE stock_on_hand > 0
),
drawn AS (
    SELECT order_id, line_no AS stock_line_no, product_id, warehouse_id,
           (least(wanted_through, held_through)
            - greatest(wanted_through - qty, held_through - stock_on_hand))::BIGINT AS units
    FROM wanted JOIN held USING (product_id)
    WHERE units > 0
)
SELECT * FROM drawn
UNION ALL
SELECT order_id, NULL, product_id, NULL, (qty - coalesce(sum(units), 0))::BIGINT AS lacking
FROM wanted LEFT JOIN drawn USING (order_id, product_id)
GROUP BY order_id, product_id, qty
HAVING lacking > 0
