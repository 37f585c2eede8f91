WITH positions AS (
    SELECT product_id, warehouse_id, sum(stock_on_hand)::BIGINT AS stock, abs(stock - 100) AS gap
    FROM inventory
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock_on_hand IS NOT NULL
    GROUP BY 1, 2
),
queued AS (
    SELECT *, sum(gap) OVER (PARTITION BY product_id, stock < 100 ORDER BY gap DESC, warehouse_id) - gap AS ahead,
           least(sum(greatest(stock - 100, 0)) OVER product, sum(greatest(100 - stock, 0)) OVER product) AS moved
    FROM positions
    WINDOW product AS (PARTITION BY product_id)
)
SELECT product_id, warehouse_id, stock AS stock_before,
       (stock + sign(100 - stock) * least(gap, greatest(moved - ahead, 0)))::BIGINT AS stock_after,
       moved::BIGINT AS product_units_moved
FROM queued
