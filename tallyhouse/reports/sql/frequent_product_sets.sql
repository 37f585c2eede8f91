WITH RECURSIVE subsets AS (
    SELECT basket, [product_id] AS ids FROM basket_items
    UNION ALL
    SELECT basket, list_append(ids, product_id)
    FROM subsets JOIN basket_items USING (basket)
    WHERE product_id > ids[-1] AND len(ids) < 5
      AND (ids[-1], product_id) IN (SELECT (product_a, product_b) FROM basket_pairs WHERE shared_baskets >= 3)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS basket_count
FROM subsets
WHERE len(ids) > 1
GROUP BY ids
HAVING count(*) >= 3 AND count(*) * 100000 >= (SELECT max(basket) FROM basket_items)
