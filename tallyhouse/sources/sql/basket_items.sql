-- The distinct products of each completed checkout.
SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, order_date) AS basket, product_id
FROM purchases
WHERE product_id IS NOT NULL
