SELECT product_id,
       CASE WHEN was.line_no IS NULL THEN 'inserted'
            WHEN sent.line_no IS NULL THEN 'retired'
            WHEN (was.product_name, was.category, was.price)
                 IS DISTINCT FROM (sent.product_name, sent.category, sent.price) THEN 'updated'
            ELSE 'unchanged' END AS action,
       if(sent.line_no IS NULL, was.product_name, sent.product_name) AS product_name,
       if(sent.line_no IS NULL, was.category, sent.category) AS category,
       if(sent.line_no IS NULL, was.price, sent.price) AS price,
       was.category AS old_category, was.price AS old_price
FROM first_products was FULL JOIN (SELECT * FROM landed_products WHERE is_first) sent USING (product_id)
WHERE product_id IS NOT NULL
