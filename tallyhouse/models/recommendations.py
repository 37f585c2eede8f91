"""Product recommendations based on co-purchases, falling back to recent popularity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero
from tallyhouse.functions.orders import ordered_between
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.operators.running import running_sums
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.reports.baskets import build_checkout_baskets
from tallyhouse.scratch import materialize

POPULARITY_HALF_LIFE_DAYS = 90
# Smoothing prior added to each product's co-purchase total, to discount the shares of rarely bought products.
PRIOR_PAIRINGS = 10
# Pairs below this share of a product's co-purchases are treated as noise.
MIN_COPURCHASE_SHARE = 0.02
COPURCHASE_WEIGHT = 0.5


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's time-decayed share of buyers (``popularity``) and its popularity rank (``place``)."""
    weights = purchases.groupBy("product_id").agg(
        F.sum(F.pow(0.5, F.col("age") / POPULARITY_HALF_LIFE_DAYS)).alias("weight"),
        F.lit(1).alias("products"),
    )
    return running_sums(
        weights, [], [F.desc("weight"), "product_id"], "weight", "products"
    ).select(
        "product_id",
        coalesce_zero(F.try_divide("weight", "overall_weight")).alias("popularity"),
        F.col("running_products").alias("place"),
    )


def _get_candidate_ranks(buyers: DataFrame, owned: DataFrame, top_n: int) -> DataFrame:
    """Return ``user_id`` and ``place`` rows covering the ``top_n`` most popular products each buyer does not own.

    Such a product ranks in the overall ``top_n`` or at most ``top_n`` below an owned product, and its rank never
    exceeds ``top_n`` plus the number of owned products. Each row therefore explodes into at most ``top_n`` rows.
    """
    first = F.greatest("place", F.lit(top_n)) + 1
    last = F.least("place", "owned_count") + top_n
    after_owned = owned.filter(first <= last).select(
        "user_id", F.explode(F.sequence(first, last)).alias("place")
    )
    return after_owned.union(
        buyers.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(top_n))))
    )


def _count_copurchase_join_rows(owned: DataFrame, affinities: DataFrame) -> int:
    """Count the rows that joining ``owned`` to ``affinities`` would produce, without running that join."""
    owner_counts, copurchase_counts = (
        df.groupBy("product_id").count() for df in (owned, affinities)
    )
    joined_counts = owner_counts.toDF("product_id", "owners").join(
        copurchase_counts, "product_id"
    )
    return joined_counts.agg(F.sum(F.col("owners") * F.col("count"))).first()[0] or 0


def recommend(
    orders: DataFrame,
    start: date,
    top_n: int = 10,
    min_share: float = MIN_COPURCHASE_SHARE,
) -> DataFrame:
    """Return each buyer's ``top_n`` highest-scoring products among those they had not bought before ``start``.

    A product's score is its popularity plus its co-purchase affinity (``pull``) with the buyer's own products.
    Buyers are never cross joined with the catalog. A product with no affinity can only be recommended if it is
    among the ``top_n`` most popular that the buyer does not own, so scoring those gives the exact result.
    A co-purchase counts if it occurs more than once and makes up at least ``min_share`` of the owned product's
    repeated co-purchases.
    """
    baskets = build_checkout_baskets(
        orders.filter(ordered_between(None, start - timedelta(days=1)))
    )
    bought = materialize(
        baskets.items.groupBy("user_id", F.col("item").alias("product_id")).agg(
            F.datediff(F.lit(start), F.max("order_date")).alias("age")
        )
    )
    buyers = materialize(
        bought.groupBy("user_id").agg(F.count("*").alias("owned_count"))
    )
    popularity = materialize(_rank_by_popularity(bought))

    # Until the final join, candidate products are keyed by popularity rank (``place``).
    ranks = popularity.select("product_id", "place")
    copurchases = baskets.companions(min_share, PRIOR_PAIRINGS)
    copurchases = materialize(
        copurchases.selectExpr("a AS product_id", "b AS companion", "share")
    )
    affinities = materialize(
        salted_lookup(copurchases, ranks.toDF("companion", "place"), ["companion"])
    )
    purchase_count = bought.count()
    with_counts = salted_lookup(
        bought.drop("age"), buyers, ["user_id"], row_count=purchase_count
    )
    owned = materialize(
        salted_lookup(
            with_counts, ranks, ["product_id"], sample=bought, row_count=purchase_count
        )
    )

    related = salted_lookup(
        owned.drop("place"),
        affinities,
        ["product_id"],
        "inner",
        row_count=purchase_count,
    ).select(
        "user_id",
        "place",
        (COPURCHASE_WEIGHT * F.col("share") / F.sqrt("owned_count")).alias("pull"),
        F.lit(False).alias("is_owned"),
    )
    best_sellers = _get_candidate_ranks(buyers, owned, top_n)
    suggestions = related.union(
        best_sellers.select("user_id", "place", F.lit(0.0), F.lit(False))
    )
    candidate_rows = suggestions.union(
        owned.select("user_id", "place", F.lit(0.0), F.lit(True))
    )
    row_count = (
        _count_copurchase_join_rows(owned, affinities)
        + best_sellers.count()
        + purchase_count
    )
    candidates = (
        repartition_by_row_count(candidate_rows, row_count, "user_id", "place")
        .groupBy("user_id", "place")
        .agg(F.sum("pull").alias("pull"), F.max("is_owned").alias("is_owned"))
        .filter(~F.col("is_owned"))
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    )
    scored = salted_lookup(
        candidates,
        popularity,
        ["place"],
        "inner",
        sample=best_sellers,
        row_count=row_count,
    )
    return (
        repartition_by_row_count(
            scored.withColumn("score", F.col("popularity") + F.col("pull")),
            row_count,
            "user_id",
        )
        .select("user_id", rank.alias("item_rank"), "product_id", "score")
        .filter(F.col("item_rank") <= top_n)
    )
