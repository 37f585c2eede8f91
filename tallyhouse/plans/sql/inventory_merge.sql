WITH was AS (SELECT DISTINCT ON (product_id, warehouse_id) * FROM inventory ORDER BY line_no),
sent AS (SELECT DISTINCT ON (product_id, warehouse_id) * FROM landed_inventory ORDER BY line_no)
SELECT product_id, warehouse_id,
       CASE WHEN was.line_no IS NULL THEN 'inserted'
            WHEN sent.line_no IS NULL THEN 'deleted'
            WHEN (was.stock_on_hand, was.last_restock_date)
                 IS DISTINCT FROM (sent.stock_on_hand, sent.last_restock_date) THEN 'updated'
            ELSE 'unchanged' END AS action,
       was.stock_on_hand AS stock_before, sent.stock_on_hand AS stock_after,
       coalesce(sent.last_restock_date > was.last_restock_date, false) AS restocked
FROM was FULL JOIN sent USING (product_id, warehouse_id)
WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
