SELECT *, shared_baskets / baskets_a AS confidence,
       shared_baskets * (SELECT max(basket) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM basket_pairs
WHERE shared_baskets >= 2
