WITH RECURSIVE strong AS (
    SELECT * FROM basket_pairs
    WHERE shared_baskets >= 2 AND 20 * shared_baskets >= baskets_a + baskets_b - shared_baskets
),
links AS (SELECT product_a AS here, product_b AS there FROM strong UNION ALL SELECT product_b, product_a FROM strong),
reached AS (
    -- Only a product without a smaller neighbour can name a family.
    SELECT DISTINCT product_id, product_id AS origin FROM basket_items
    WHERE product_id NOT IN (SELECT product_b FROM strong)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = product_id WHERE there > origin
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
