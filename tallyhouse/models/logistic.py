"""Logistic regression shared by the risk models, trained with MLlib and scored with a column expression."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize

INTERCEPT = "intercept"


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def fit_weights(
    train_df: DataFrame, features: Mapping[str, Column], label: str
) -> dict[str, float]:
    """Fit the boolean column ``label`` and return the intercept and feature weights. Null features are treated as 0.

    All rows are used, with their feature values unchanged. One all-zero row per class is added as a prior,
    so that training does not fail on very small or single-class datasets.
    """
    columns = [
        _to_double_or_zero(feature).alias(name) for name, feature in features.items()
    ]
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        *[F.lit(0.0)] * len(features), "id"
    )
    weighted = (
        train_df.select(*columns, F.col(label).cast("double"))
        .union(prior)
        .groupBy(*features, label)
        .count()
    )
    regression = LogisticRegression(
        labelCol=label, weightCol="count", regParam=1e-3, tol=1e-3
    )
    model = regression.fit(
        materialize(weighted).withColumn(
            "features", array_to_vector(F.array(*features))
        )
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    }


def probability(weights: Mapping[str, float], features: Mapping[str, Column]) -> Column:
    log_odds = sum(
        (
            _to_double_or_zero(feature) * weights[name]
            for name, feature in features.items()
        ),
        F.lit(weights[INTERCEPT]),
    )
    return 1 / (1 + F.exp(-log_odds))
