SELECT f.product_id, f.line_no, f.product_name, f.category, f.price, count(*) AS row_count,
       count(DISTINCT (p.product_name, p.category, p.price)) AS version_count
FROM first_products f JOIN products p ON p.product_id IS NOT DISTINCT FROM f.product_id
GROUP BY ALL
