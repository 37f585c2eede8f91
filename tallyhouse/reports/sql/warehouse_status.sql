SELECT warehouse_id, count(DISTINCT product_id) AS product_count, sum(stock_on_hand)::BIGINT AS total_stock,
       sum(stock_on_hand * price) AS stock_value,
       count(*) FILTER (stock_on_hand <= 10) AS critical_rows,
       count(*) FILTER (stock_on_hand BETWEEN 11 AND 50) AS low_rows,
       count(*) FILTER (stock_on_hand BETWEEN 51 AND 100) AS warning_rows,
       count(*) FILTER (stock_on_hand > 100) AS normal_rows,
       count(*) FILTER (stock_on_hand IS NULL) AS unknown_rows
FROM inventory LEFT JOIN first_products USING (product_id)
GROUP BY warehouse_id
