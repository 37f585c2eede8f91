SELECT product_id, total_stock, coalesce(units, 0) AS units_28d,
       CASE WHEN total_stock IS NOT NULL THEN 28 * greatest(total_stock, 0) / units END AS days_of_cover
FROM (SELECT product_id, sum(stock_on_hand)::BIGINT AS total_stock FROM inventory GROUP BY 1)
LEFT JOIN (
    SELECT product_id, sum(qty)::BIGINT AS units
    FROM completed
    WHERE qty > 0 AND DATE '2025-10-22' - order_day BETWEEN 0 AND 27
    GROUP BY 1
) USING (product_id)
WHERE product_id IS NOT NULL
