SELECT product_id, earned / 1e6 AS revenue, revenue_position, through / total AS cumulative_share,
       CASE WHEN (through - earned) * 100 < total * 80 THEN 'A' WHEN (through - earned) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS revenue_position, sum(earned) OVER best_first AS through,
           sum(earned) OVER () AS total
    FROM (SELECT product_id, sum(micros) AS earned FROM completed WHERE product_id IS NOT NULL GROUP BY 1)
    WHERE earned > 0
    WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
