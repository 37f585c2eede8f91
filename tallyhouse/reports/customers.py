"""Customer recency, frequency and monetary value (RFM) and repeat-purchase reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, sum_or_zero, integer_divide
from tallyhouse.functions.money import exact_revenue
from tallyhouse.functions.orders import month_label, order_day
from tallyhouse.operators.running import rank_distinct_values
from tallyhouse.reports.cohorts import filter_purchases
from tallyhouse.scratch import materialize

MAX_RFM_SCORE = 5


def _latest(df: DataFrame, date_col: str) -> Column:
    return F.lit(df.agg(F.max(date_col)).first()[0]).cast("date")


def build_buyer_profiles(orders: DataFrame, spend: Column) -> DataFrame:
    """Return each buyer's ``first_day``, ``recency_days``, distinct ``order_days`` and aggregated ``spend``.

    Recency is measured relative to the latest purchase across all buyers.
    """
    buyers = materialize(
        filter_purchases(orders)
        .withColumn("day", order_day())
        .groupBy("user_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("order_days"),
            coalesce_zero(spend).alias("spend"),
        )
    )
    recency = F.datediff(_latest(buyers, "last_day"), "last_day")
    return buyers.select(
        "user_id", "first_day", recency.alias("recency_days"), "order_days", "spend"
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, by the share of buyers ranked below them.

    Ties get the same score. An exact distributed ranking finds the minimum value for each score, and buyers
    are then compared against those fifteen thresholds, avoiding a join or an unpartitioned window.
    """
    buyers = build_buyer_profiles(orders, exact_revenue())
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_days"),
        "m_score": F.col("spend"),
    }
    unpivoted = buyers.select(
        [metric.cast("decimal(38,6)").alias(name) for name, metric in metrics.items()]
    ).unpivot([], list(metrics), "measure", "merit")
    thresholds = (
        rank_distinct_values(unpivoted, ["measure"], "merit")
        .groupBy(
            "measure",
            (
                integer_divide(F.col("ahead") * MAX_RFM_SCORE, F.col("group_size")) + 1
            ).alias("score"),
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        qualifying_scores = [
            F.when(metrics[name] >= row.least, row.score)
            for row in thresholds
            if row.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *qualifying_scores)).alias(name)

    cohort = month_label("first_day").alias("cohort_month")
    spend = F.col("spend").cast("double")
    return buyers.select(
        "user_id",
        cohort,
        "recency_days",
        "order_days",
        spend,
        *map(build_score_column, metrics)
    )


def compute_second_purchase_curve(orders: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of buyers who have not yet repurchased, by days since their first purchase.

    Buyers without a second purchase are right-censored: they are at risk only for as long as they were observed.
    """
    order_days = F.sort_array(F.collect_set(order_day()))
    counts_by_dates = materialize(
        filter_purchases(orders)
        .groupBy("user_id")
        .agg(
            order_days[0].alias("first_day"),
            F.get(order_days, 1).alias("second_day"),
            F.max(order_day()).alias("last_day"),
        )
        .groupBy("first_day", "second_day")
        .agg(F.count("*").alias("buyers"), F.max("last_day").alias("last_day"))
    )
    has_repurchased = F.col("second_day").isNotNull()
    buyer_count = F.col("buyers")
    counts_by_duration = counts_by_dates.groupBy(
        F.datediff(
            F.coalesce("second_day", _latest(counts_by_dates, "last_day")), "first_day"
        ).alias("wait_days")
    ).agg(
        F.sum(buyer_count).alias("buyers"),
        sum_or_zero(F.when(has_repurchased, buyer_count)).alias("repurchased"),
        sum_or_zero(F.when(~has_repurchased, buyer_count)).alias("censored"),
    )
    # These windows are unpartitioned, but process at most one row per day of history.
    at_risk = F.sum(buyer_count).over(Window.orderBy(F.desc("wait_days")))
    survival_probability = F.product(1 - F.col("repurchased") / F.col("at_risk")).over(
        Window.orderBy("wait_days")
    )
    return counts_by_duration.select(
        "wait_days", at_risk.alias("at_risk"), "repurchased", "censored"
    ).withColumn("not_yet_share", survival_probability)
