"""Market basket analysis. A basket is the set of products in a user's completed orders with the same timestamp."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null
from tallyhouse.operators.cooccurrence import TILE_SIZE, Baskets
from tallyhouse.operators.graphs import symmetrize_edges, connected_components, pagerank
from tallyhouse.operators.joins import lookup, salted_lookup
from tallyhouse.reports.cohorts import filter_purchases
from tallyhouse.scratch import materialize


def build_checkout_baskets(orders: DataFrame, tile_size: int = TILE_SIZE) -> Baskets:
    """Build baskets from completed orders, computed once for reuse across the reports in this module."""
    purchases = filter_purchases(orders).filter(all_not_null("product_id"))
    return Baskets(
        purchases.select(
            "user_id", "order_date", F.col("product_id").alias("item")
        ).distinct(),
        tile_size,
    )


def find_product_pairs(baskets: Baskets, min_shared: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_shared`` baskets, with confidence and lift."""
    pairs = pair_counts = materialize(
        baskets.frequent_pairs(min_shared).toDF(
            "product_a", "product_b", "shared_baskets"
        )
    )
    for side in "ab":
        item_counts = baskets.item_counts.toDF(f"product_{side}", f"baskets_{side}")
        pairs = salted_lookup(
            pairs, item_counts, [f"product_{side}"], sample=pair_counts
        )
    confidence = F.col("shared_baskets") / F.col("baskets_a")
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * baskets.count / F.col("baskets_b"),
        }
    )


def find_product_families(
    baskets: Baskets, min_shared: int = 2, min_jaccard_percent: int = 5
) -> DataFrame:
    """Group products into families (connected components), each identified by its smallest product id.

    Two products have an edge if they share at least ``min_shared`` baskets and their Jaccard similarity is at
    least ``min_jaccard_percent``.
    """
    components = connected_components(
        baskets.similar_pairs(min_shared, min_jaccard_percent)
    )
    families = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    item_families = lookup(components, families, ["component"]).withColumnRenamed(
        "node", "item"
    )
    return baskets.item_counts.join(item_families, "item", "left").select(
        F.col("item").alias("product_id"),
        F.coalesce("smallest", "item").alias("family_id"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )


def product_centrality(baskets: Baskets) -> DataFrame:
    """Compute each product's degree and PageRank, with edges weighted by the number of shared baskets."""
    edges = symmetrize_edges(baskets.narrow_links).withColumnRenamed("count", "weight")
    cliques = (
        baskets.wide_items.selectExpr("number AS clique", "item AS node", "size")
        if baskets.has_wide
        else None
    )
    scores = pagerank(edges, cliques).withColumnRenamed("node", "item")
    return (
        baskets.neighbour_counts()
        .join(scores, "item")
        .withColumnRenamed("item", "product_id")
    )


def find_frequent_itemsets(
    baskets: Baskets,
    min_baskets: int = 3,
    min_share: Fraction = Fraction(1, 100_000),
    max_size: int = 5,
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` products whose support meets ``min_baskets`` and ``min_share``.

    As in Apriori, itemsets grow one product at a time, by combining two frequent itemsets in the same basket
    that differ only in their last product. MLlib's FP-growth cannot limit itemset size, so three identical
    baskets of forty products would make it enumerate 2^40 itemsets.
    """
    min_support = max(min_baskets, math.ceil(min_share * baskets.count))
    if min_support > min_baskets:
        # Prune infrequent products early: in a large dataset, most are below the minimum support.
        frequent_items = baskets.item_counts.filter(F.col("count") >= min_support)
        baskets = baskets.derive(
            salted_lookup(baskets.items, frequent_items, ["item"], "left_semi")
        )
    levels, prefix_cols = [], []
    while True:
        item_cols = [*prefix_cols, "a", "b"]
        candidates = baskets.occurrences(min_support)
        frequent_itemsets = materialize(
            candidates.groupBy(item_cols).count().filter(F.col("count") >= min_support)
        )
        levels.append(
            frequent_itemsets.select(
                F.concat_ws(",", *item_cols), F.lit(len(item_cols)), "count"
            )
        )
        if len(item_cols) >= max_size or frequent_itemsets.isEmpty():
            return reduce(DataFrame.union, levels).toDF(
                "product_ids", "set_size", "basket_count"
            )
        # Within a checkout, itemsets with the same prefix (all but the last product) form a next-level basket.
        prefix_cols.append(f"product_{len(item_cols) - 1}")
        next_items = lookup(
            candidates, frequent_itemsets, item_cols, "left_semi"
        ).withColumnsRenamed({"a": prefix_cols[-1], "b": "item"})
        baskets = baskets.derive(next_items)
