-- Every two products that share a basket, with the baskets that hold both and each.
WITH sizes AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_baskets,
       size_a.baskets AS baskets_a, size_b.baskets AS baskets_b
FROM basket_items a
JOIN basket_items b ON a.basket = b.basket AND a.product_id < b.product_id
JOIN sizes size_a ON size_a.product_id = a.product_id
JOIN sizes size_b ON size_b.product_id = b.product_id
GROUP BY ALL
