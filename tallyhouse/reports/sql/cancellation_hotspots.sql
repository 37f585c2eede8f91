WITH outcomes AS (
    SELECT product_id, category, count(*) AS settled, count(*) FILTER (lower(order_status) = 'cancelled') AS cancelled
    FROM latest_orders LEFT JOIN first_products USING (product_id)
    WHERE lower(order_status) IN ('completed', 'cancelled') AND product_id IS NOT NULL
    GROUP BY ALL
),
pooled AS (
    SELECT *, sum(settled) OVER (PARTITION BY category) AS all_settled,
           sum(cancelled) OVER (PARTITION BY category) AS all_cancelled
    FROM outcomes
),
rates AS (
    SELECT *, nullif(all_settled - settled, 0) AS peers, all_cancelled / all_settled AS share,
           nullif(sqrt(share * (1 - share) * (1 / settled + 1 / peers)), 0) AS spread,
           cancelled AS a, settled - a AS b, all_cancelled - a AS c, all_settled - settled - c AS d,
           exp(lgamma(a + b + 1) + lgamma(c + d + 1) + lgamma(a + c + 1) + lgamma(b + d + 1) - lgamma(all_settled + 1)
               - lgamma(a + 1) - lgamma(b + 1) - lgamma(c + 1) - lgamma(d + 1)) AS chance,
           b * c / ((a + 1) * (d + 1)) AS ratio,
           CASE WHEN spread IS NULL THEN NULL WHEN ratio < 1 THEN least(chance / (1 - ratio), 1) ELSE 1 END AS p_value
    FROM pooled
),
ranked AS (SELECT p_value, cume_dist() OVER (ORDER BY p_value) AS reached FROM rates WHERE p_value IS NOT NULL)
SELECT product_id, category, settled AS settled_orders, cancelled / settled AS cancel_rate,
       (all_cancelled - cancelled) / peers AS peer_rate, (cancel_rate - peer_rate) / spread AS z_score, p_value,
       coalesce(p_value <= (SELECT max(p_value) FROM ranked WHERE p_value <= 0.05 * reached), false) AS is_hotspot
FROM rates
