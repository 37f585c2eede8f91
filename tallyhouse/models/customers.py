"""Customer churn prediction and segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_value
from tallyhouse.functions.orders import order_day, ordered_between
from tallyhouse.models.logistic import fit_weights, probability
from tallyhouse.reports.cohorts import filter_purchases
from tallyhouse.reports.customers import build_buyer_profiles
from tallyhouse.scratch import materialize


def _build_churn_snapshot(
    visits: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Compute each buyer's features at ``as_of_date`` and a ``churned`` label for the following horizon."""
    days_before = F.datediff(F.lit(as_of_date), "day")
    age_days = F.when(days_before >= 0, days_before)
    return (
        visits.groupBy("user_id")
        .agg(
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count(age_days).alias("visits"),
            F.count_if(age_days < horizon_days).alias("recent_visits"),
            (F.count_if(days_before.between(-horizon_days, -1)) == 0).alias("churned"),
        )
        .filter(F.col("visits") > 0)
    )


def predict_churn_risk(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the ``risk`` that each buyer known at ``cutoff`` makes no purchase in the next ``horizon_days``.

    The model is trained on a snapshot from one horizon earlier, so all its labels are known at the cutoff.
    Orders after the cutoff are used only to populate ``churned`` for evaluation.
    """
    horizon = timedelta(days=horizon_days)
    purchases = filter_purchases(orders).filter(ordered_between(None, cutoff + horizon))
    visits = materialize(
        purchases.select("user_id", order_day().alias("day")).distinct()
    )
    log_cols = {
        f"log_{name}": F.log1p(name)
        for name in ("recency_days", "tenure_days", "visits", "recent_visits")
    }
    features = log_cols | {
        "horizons_away": F.least(F.col("recency_days") / horizon_days, F.lit(3))
    }
    weights = fit_weights(
        _build_churn_snapshot(visits, cutoff - horizon, horizon_days),
        features,
        "churned",
    )
    buyers = _build_churn_snapshot(visits, cutoff, horizon_days)
    return buyers.select(
        "user_id",
        "recency_days",
        "churned",
        probability(weights, features).alias("risk"),
    )


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster buyers with k-means on recency, log frequency and log spend, each scaled to unit variance.

    Segments are numbered from 1 in ascending order of mean spend.
    """
    buyers = build_buyer_profiles(orders, F.sum(line_value())).drop("first_day")
    rfm_cols = {
        "x": F.col("recency_days"),
        "y": F.log("order_days"),
        "z": F.log1p(F.greatest("spend", F.lit(0))),
    }
    stddevs = buyers.agg(
        *[F.stddev_pop(col).alias(name) for name, col in rfm_cols.items()]
    ).first()
    if stddevs.x is None:
        return buyers.withColumn("segment", F.lit(1))
    scaled = buyers.withColumns(
        {name: col / (stddevs[name] or 1.0) for name, col in rfm_cols.items()}
    )
    features = array_to_vector(F.array(*rfm_cols))
    k_means = KMeans(
        k=num_segments, seed=seed, weightCol="count", initSteps=3, maxIter=100, tol=5e-3
    )
    # Fit on distinct points weighted by count, so a frequent point cannot be sampled for every initial centroid.
    model = k_means.fit(
        materialize(scaled.groupBy(*rfm_cols).count()).withColumn("features", features)
    )
    clustered = model.transform(scaled.withColumn("features", features))

    by_spend = sorted(
        clustered.groupBy("prediction").avg("spend").collect(),
        key=lambda cluster: cluster[::-1],
    )
    segment = F.array_position(
        F.lit([cluster.prediction for cluster in by_spend]), F.col("prediction")
    )
    return clustered.select(*buyers.columns, segment.cast("int").alias("segment"))
