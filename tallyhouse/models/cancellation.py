"""Order cancellation risk model, using features available at checkout."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null
from tallyhouse.functions.money import line_value
from tallyhouse.functions.orders import has_status, order_month
from tallyhouse.models.logistic import fit_weights, probability
from tallyhouse.operators.dedup import get_latest_orders
from tallyhouse.operators.enrich import with_category
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.scratch import materialize
from tallyhouse.sinks.warehouse import Warehouse

# These columns are target-encoded using historical cancellations.
TARGET_ENCODED_KEYS = ("user_id", "category")
# Smoothing prior: at this many expected cancellations, a key's history and the global rate have equal weight.
PRIOR_CANCELLATIONS = 2


def get_settled_orders(history: DataFrame, products: DataFrame) -> DataFrame:
    """Return dated orders whose latest version is completed or cancelled, with a ``cancelled`` label and category."""
    settled = get_latest_orders(history).filter(
        has_status("completed", "cancelled") & all_not_null("order_date")
    )
    labelled = settled.withColumn("cancelled", has_status("cancelled")).drop(
        "order_status"
    )
    return materialize(with_category(labelled, products, sample=history))


def _build_features() -> dict[str, Column]:
    return {
        "log_value": F.when(line_value() > 0, F.log1p(line_value())),
        "has_value": line_value() > 0,
        "at_night": F.hour("order_date").between(1, 5),
        **{f"{key}_record": F.col(f"{key}_record") for key in TARGET_ENCODED_KEYS},
    }


def _smoothed_log_ratio(key: str, observed: Column, expected: Column) -> Column:
    """Return the log ratio of cancellations to those expected at the global rate, shrunk toward 0 for low counts."""
    ratio = (coalesce_zero(observed) + PRIOR_CANCELLATIONS) / (
        coalesce_zero(expected) + PRIOR_CANCELLATIONS
    )
    return F.log(ratio).alias(f"{key}_record")


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression on order value, time of day, and target encodings (``records``) of buyer and category."""

    weights: dict[str, float]
    records: dict[str, DataFrame]

    @classmethod
    def train(cls, settled_orders: DataFrame) -> "CancellationModel":
        """Train on ``get_settled_orders`` output. Rows are encoded from prior months only, to avoid target leakage."""
        train_df = base_df = settled_orders.withColumn("month", order_month())
        count_aggs = [
            F.count_if("cancelled").alias("cancelled"),
            F.count("*").alias("orders"),
        ]
        monthly = {
            key: materialize(train_df.groupBy(key, "month").agg(*count_aggs))
            for key in TARGET_ENCODED_KEYS
        }
        observed = F.sum("cancelled")
        num_orders = F.sum("orders")
        global_rate = monthly["category"].agg(observed / num_orders).first()[0] or 0.0
        encodings = {}
        for key in TARGET_ENCODED_KEYS:
            window = (
                Window.partitionBy(key)
                .orderBy("month")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            as_of_encoding = _smoothed_log_ratio(
                key, observed.over(window), num_orders.over(window) * global_rate
            )
            monthly_encodings = monthly[key].select(key, "month", as_of_encoding)
            train_df = salted_lookup(
                train_df, monthly_encodings, [key, "month"], sample=base_df
            )
            encodings[key] = (
                monthly[key]
                .groupBy(key)
                .agg(_smoothed_log_ratio(key, observed, num_orders * global_rate))
            )
        return cls(fit_weights(train_df, _build_features(), "cancelled"), encodings)

    def save(self, path: str) -> None:
        """Save the model as the tables ``weights``, ``user_id_records`` and ``category_records``."""
        tables = {
            f"{key}_records": encodings for key, encodings in self.records.items()
        }
        spark = self.records[TARGET_ENCODED_KEYS[0]].sparkSession
        weights = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        Warehouse(spark, path).write_all(
            tables | {"weights": spark.createDataFrame(weights)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CancellationModel":
        tables = Warehouse(spark, path)
        return cls(
            dict(tables.read("weights").collect()),
            {key: tables.read(f"{key}_records") for key in TARGET_ENCODED_KEYS},
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``risk`` to orders. Requires a category column; status is ignored, and any value may be null."""
        encoded = orders
        for key, encodings in self.records.items():
            encoded = salted_lookup(encoded, encodings, [key], sample=orders)
        return encoded.select(
            *orders.columns, probability(self.weights, _build_features()).alias("risk")
        )
