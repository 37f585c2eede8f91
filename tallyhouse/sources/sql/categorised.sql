-- Completed order lines with the category and list price of the product's first catalog line.
SELECT completed.*, category, price FROM completed LEFT JOIN first_products USING (product_id)
