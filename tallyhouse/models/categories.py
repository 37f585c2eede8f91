"""Product category classification from product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null, sum_or_zero
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.scratch import materialize


def _extract_terms() -> Column:
    """Extract the distinct lowercase unigrams and bigrams of ``product_name``, in any Unicode script."""
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{M}]+"), 0)
    bigrams = F.regexp_extract_all(
        F.array_join(words, " "), F.lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"), 1
    )
    return F.array_union(words, bigrams)


def compute_term_votes(train_df: DataFrame, min_votes: int = 1) -> DataFrame:
    """Compute the model's weight (``votes``) for each ``term`` and ``category``.

    The weight is the squared fraction of the term's products that are in the category, scaled by 1000 and floored.
    Squaring lets one discriminative term, such as "kettle", outweigh several brands and adjectives common to all
    categories. The denominator is smoothed by adding one, to avoid overconfidence in terms seen only once.
    Weights below ``min_votes`` are dropped as noise.
    """
    terms = train_df.select("category", F.explode(_extract_terms()).alias("term"))
    counts = materialize(terms.groupBy("term", "category").count())
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"))
    share = F.col("count") / (F.col("total") + 1)
    votes = F.floor(share * share * 1000)
    return (
        counts.join(totals, "term")
        .filter(votes >= min_votes)
        .select("term", "category", votes.alias("votes"))
    )


def suggest_categories(
    train_df: DataFrame, products: DataFrame, min_votes: int = 1
) -> DataFrame:
    """Add ``suggested_category`` to ``products`` (one row per id), using the names and categories in ``train_df``.

    Names with no known term fall back to the most frequent category. The model remains a DataFrame, so there is
    no limit on vocabulary size.
    """
    train_df = train_df.filter(all_not_null("product_name", "category"))
    top_category = F.min_by("category", F.struct(-F.col("votes"), "category"))
    fallback_category = (
        train_df.groupBy("category").agg(F.count("*").alias("votes")).agg(top_category)
    )
    terms = products.select("product_id", F.explode(_extract_terms()).alias("term"))
    predictions = (
        salted_lookup(
            terms, materialize(compute_term_votes(train_df, min_votes)), ["term"]
        )
        .groupBy("product_id", "category")
        .agg(sum_or_zero("votes").alias("votes"))
        .groupBy("product_id")
        .agg(top_category.alias("elected"))
    )
    return products.join(predictions, "product_id", "left").select(
        *products.columns,
        F.coalesce("elected", fallback_category.scalar()).alias("suggested_category")
    )
