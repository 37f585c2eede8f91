WITH stock AS (
    SELECT product_id, coalesce(sum(stock_on_hand), 0)::BIGINT AS total_stock,
           count(line_no) > 0 AND sum(stock_on_hand) IS NULL AS stock_unknown
    FROM (SELECT product_id FROM products UNION SELECT product_id FROM inventory) LEFT JOIN inventory USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY 1
),
terms AS (
    SELECT * FROM purchase_terms WHERE valid_from <= DATE '2025-10-22'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, line_no DESC) = 1
),
daily AS (
    SELECT product_id, day, coalesce(sum(qty), 0) AS units
    FROM (SELECT product_id, DATE '2025-10-22' - unnest(range(56))::INT AS day FROM stock)
    LEFT JOIN (SELECT product_id, order_day AS day, qty FROM completed WHERE qty > 0) USING (product_id, day)
    GROUP BY ALL
),
demand AS (
    SELECT product_id, daily_demand, supplier_id, 7 + CASE WHEN lead_days > 0 THEN lead_days ELSE 14 END AS cover_days,
           ceil(1.6448536269514722 * spread * sqrt(cover_days))::BIGINT AS safety_stock,
           ceil(sold * cover_days / 56)::BIGINT + safety_stock AS target_stock
    FROM (SELECT product_id, avg(units) AS daily_demand, stddev_pop(units) AS spread, sum(units) AS sold FROM daily
          GROUP BY 1)
    LEFT JOIN terms USING (product_id)
),
promised AS (
    SELECT product_id, sum(qty)::BIGINT AS units FROM latest_orders WHERE lower(order_status) = 'pending' AND qty > 0
    GROUP BY 1
)
SELECT product_id, total_stock, coalesce(units, 0) AS promised_units, daily_demand, safety_stock, target_stock,
       target_stock + promised_units - greatest(total_stock, 0) AS order_units, stock_unknown, cover_days, supplier_id
FROM stock JOIN demand USING (product_id) LEFT JOIN promised USING (product_id)
WHERE order_units > 0
