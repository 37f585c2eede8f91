SELECT file_day, count(*) AS order_count, coalesce(sum(amount), 0) AS revenue, sum(factor)::BIGINT AS fanned_count,
       coalesce(sum(amount * factor), 0) AS fanned_revenue, count(*) FILTER (factor > 1) AS multiplied_orders
FROM (
    SELECT file_day, amount,
           greatest(1, (SELECT count(*) FROM products p WHERE p.product_id IS NOT DISTINCT FROM o.product_id))
           * greatest(1, (SELECT count(*) FROM inventory i WHERE i.product_id IS NOT DISTINCT FROM o.product_id))
           AS factor
    FROM completed o
)
GROUP BY file_day
