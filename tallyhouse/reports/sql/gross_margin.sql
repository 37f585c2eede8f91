WITH costed AS (
    SELECT *,
           (SELECT unit_cost FROM purchase_terms t
            WHERE t.product_id = sale.product_id AND unit_cost IS NOT NULL AND valid_from <= order_day
            ORDER BY valid_from DESC, t.line_no DESC LIMIT 1) AS unit_cost
    FROM categorised sale
    WHERE order_date IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL
),
sums AS (
    SELECT order_month, category, count(*) AS order_count,
           coalesce(sum(micros) FILTER (unit_cost IS NULL), 0) AS uncosted,
           coalesce(sum(micros) FILTER (unit_cost IS NOT NULL), 0) AS earned,
           coalesce(sum(qty * round(unit_cost * 1000000)::HUGEINT), 0) AS paid,
           count(*) FILTER (unit_price < unit_cost) AS below_cost_orders
    FROM costed
    GROUP BY 1, 2
)
SELECT order_month, category, order_count, uncosted / 1e6 AS uncosted_revenue, earned / 1e6 AS costed_revenue,
       paid / 1e6 AS cost, (earned - paid) / 1e6 AS margin,
       CASE WHEN earned > 0 THEN (earned - paid) / earned END AS margin_rate, below_cost_orders
FROM sums
