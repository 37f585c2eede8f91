SELECT product_id, n AS order_count, sorted[(n * 50 + 99) // 100] AS p50, sorted[(n * 90 + 99) // 100] AS p90,
       sorted[(n * 99 + 99) // 100] AS p99, sorted[n] AS max_value
FROM (
    SELECT product_id, count(*) AS n, list(amount ORDER BY amount) AS sorted
    FROM completed
    WHERE product_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY product_id
)
