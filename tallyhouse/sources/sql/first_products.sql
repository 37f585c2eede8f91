-- Each product's first catalog line.
SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
