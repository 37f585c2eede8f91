SELECT line_no, _source, order_id, order_date::DATE AS order_day, product_id, category, order_total, stock_on_hand
FROM landed_enriched
