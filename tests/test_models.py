"""Tests that models beat simple baselines on held-out data, avoid leakage, and handle edge-case and empty inputs."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from tallyhouse.models.customers import segment_customers
from tallyhouse.models.logistic import fit_weights
from tallyhouse.models.outliers import OrderNorms
from tallyhouse.registry import QUERIES
from tests.compare import assert_rows_equal, order_lines
from tests.shops import make_df, make_order_history, odd_shop, write_tables
from tests.together import start_concurrent_checks


def run(spark, query_name: str, data_dir: str) -> pd.DataFrame:
    return QUERIES[query_name](spark, data_dir).toArrow().to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positive_count = labels.sum()
    return (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * (~labels).sum()
    )


def test_fit_weights_recovers_known_weights_from_repeated_feature_values(spark):
    train_df = spark.range(600_000).selectExpr(
        "id % 3 AS x", "rand(1) < 1 / (1 + exp(2 - 0.5 * (id % 3))) AS outcome"
    )
    weights = fit_weights(train_df, {"x": F.col("x")}, "outcome")
    assert weights == pytest.approx({"intercept": -2, "x": 0.5}, abs=0.03)


def test_fit_weights_handles_small_scale_features(spark):
    train_df = spark.range(20_000).selectExpr(
        "id % 2 / 100 AS x", "rand(1) < if(id % 2 = 1, 0.73, 0.5) AS outcome"
    )
    assert fit_weights(train_df, {"x": F.col("x")}, "outcome")["x"] == pytest.approx(
        100, rel=0.1
    )


def test_cancellation_risk_auc_meets_order_value_baseline(spark, shop_dir):
    lines_pdf = order_lines(shop_dir, "order_id", completed_only=False).sort_values(
        ["file_day", "line_no"]
    )
    latest_pdf = lines_pdf.drop_duplicates("order_id", keep="last").set_index(
        "order_id"
    )
    status = latest_pdf.order_status.str.lower()
    holdout_pdf = latest_pdf[
        status.isin(["completed", "cancelled"])
        & (latest_pdf.order_date >= "2025-08-01")
    ].sort_index()

    result_pdf = (
        run(spark, "cancellation_risk", shop_dir).set_index("order_id").sort_index()
    )
    assert (
        result_pdf.cancelled.to_dict()
        == (status[holdout_pdf.index] == "cancelled").to_dict()
    )
    assert result_pdf.risk.between(0, 1).all()
    assert area_under_roc(result_pdf.risk, result_pdf.cancelled) >= area_under_roc(
        holdout_pdf.value.fillna(0), result_pdf.cancelled
    )


def test_churn_risk_is_calibrated_and_auc_meets_recency_baseline(spark, shop_dir):
    lines_pdf = order_lines(shop_dir, "user_id", "order_date")
    age_days = (
        pd.Timestamp("2025-07-24") - lines_pdf.order_date.dt.normalize()
    ).dt.days
    retained_users = set(lines_pdf.user_id[age_days.between(-90, -1)])

    result_pdf = run(spark, "customer_churn_risk", shop_dir).set_index("user_id")
    assert (
        result_pdf.recency_days.to_dict()
        == age_days[age_days >= 0].groupby(lines_pdf.user_id).min().to_dict()
    )
    assert (result_pdf.churned != result_pdf.index.isin(retained_users)).all()
    assert area_under_roc(result_pdf.risk, result_pdf.churned) >= area_under_roc(
        result_pdf.recency_days, result_pdf.churned
    )
    assert result_pdf.risk.mean() == pytest.approx(result_pdf.churned.mean(), abs=0.05)


def test_segments_have_lower_inertia_than_spend_quintiles(spark, shop_dir):
    result_pdf = run(spark, "customer_segments", shop_dir)
    assert sorted(result_pdf.user_id) == sorted(
        set(order_lines(shop_dir, "user_id", "order_date").user_id)
    )
    features_pdf = pd.concat(
        [
            result_pdf.recency_days,
            np.log(result_pdf.order_days),
            np.log1p(result_pdf.spend.clip(lower=0)),
        ],
        axis=1,
    )
    scaled_pdf = features_pdf / features_pdf.std()

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled_pdf - scaled_pdf.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_pdf.groupby(result_pdf.segment).mean().to_numpy()
    nearest_segment = 1 + ((scaled_pdf.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1)
    assert (nearest_segment == result_pdf.segment).mean() >= 0.97
    assert compute_inertia(result_pdf.segment) < compute_inertia(
        pd.qcut(result_pdf.spend.rank(method="first"), 5, labels=False)
    )
    assert list(result_pdf.groupby("segment").spend.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_five_distinct_points_yield_five_segments_even_when_close_or_imbalanced(spark):
    spends = [10.0] * 200 + [10.01, 10.02, 10.03, 5000.0]
    order_lines = make_order_history(
        *[{"user_id": user, "unit_price": spend} for user, spend in enumerate(spends)]
    )
    result_df = (
        segment_customers(make_df(spark, "order_history", order_lines))
        .select("segment", "spend")
        .distinct()
    )
    assert_rows_equal(result_df, list(enumerate(sorted(set(spends)), start=1)))


def test_kmeans_fits_all_distinct_points_on_large_input(spark, shop_dir, monkeypatch):
    fit_row_counts, original_fit = [], KMeans.fit
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda estimator, df: fit_row_counts.append(df.count())
        or original_fit(estimator, df),
    )
    result_pdf = run(spark, "customer_segments", shop_dir)
    features_pdf = result_pdf[["recency_days", "order_days"]].assign(
        spend=result_pdf.spend.clip(lower=0).round(6)
    )
    assert fit_row_counts[0] >= len(features_pdf.drop_duplicates()) > 1000


def test_demand_forecast_beats_naive_last_week_baseline(spark, shop_dir):
    lines_pdf = order_lines(shop_dir, "product_id", "order_date").query("qty > 0")
    week_offset = (lines_pdf.order_date - pd.Timestamp("2025-09-01")).dt.days // 7
    units_pdf = (
        lines_pdf.groupby(["product_id", week_offset]).qty.sum().unstack(fill_value=0)
    )
    units_pdf = units_pdf[units_pdf.loc[:, :-1].sum(axis=1) > 0]

    result_pdf = run(spark, "demand_forecast", shop_dir).pivot(
        index="product_id", columns="week_start"
    )
    actual = result_pdf.actual_units.to_numpy()
    forecast = result_pdf.forecast_units.to_numpy()
    assert (
        list(result_pdf.index) == list(units_pdf.index)
        and (actual == units_pdf.loc[:, 0:3].to_numpy()).all()
    )
    assert (forecast >= 0).all() and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.2
    )
    assert abs(forecast - actual).sum() < abs(units_pdf[[-1]].to_numpy() - actual).sum()


def assert_ten_new_products_each(
    result_pdf: pd.DataFrame, purchases: pd.Series
) -> None:
    known_products = set().union(*purchases)
    user_recs_pdf = result_pdf.sort_values("item_rank").groupby("user_id").agg(list)
    assert set(user_recs_pdf.index) == {
        user for user, products in purchases.items() if products != known_products
    }
    for user, ranks, products, scores in user_recs_pdf.itertuples():
        assert ranks == list(
            range(1, 1 + min(10, len(known_products - purchases[user])))
        )
        assert len(set(products) & known_products - purchases[user]) == len(products)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_recommendation_hit_rate_beats_popularity_baseline(spark, shop_dir):
    lines_pdf = order_lines(shop_dir, "user_id", "product_id", "order_date")
    train_items, test_items = (
        split.groupby("user_id").product_id.agg(set)
        for _, split in lines_pdf.groupby(lines_pdf.month >= "2025-08")
    )
    buyer_counts = Counter(product for products in train_items for product in products)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def count_hits(recs_by_user: dict) -> int:
        return sum(
            not test_items[user].isdisjoint(recs_by_user[user])
            for user in test_items.index.intersection(train_items.index)
        )

    result_pdf = run(spark, "product_recommendations", shop_dir)
    assert_ten_new_products_each(result_pdf, train_items)
    baseline_recs = {
        user: [product for product in best_sellers if product not in purchased][:10]
        for user, purchased in train_items.items()
    }
    assert count_hits(result_pdf.groupby("user_id").product_id.agg(list)) > count_hits(
        baseline_recs
    )


def test_recommends_all_unpurchased_products_when_few_remain(
    large_scale_spark, odd_dir
):
    train_pdf = order_lines(odd_dir, "user_id", "product_id", "order_date").query(
        "month < '2025-08'"
    )
    result_pdf = run(large_scale_spark, "product_recommendations", odd_dir)
    assert_ten_new_products_each(
        result_pdf, train_pdf.groupby("user_id").product_id.agg(set)
    )


def test_category_suggestions_beat_majority_class_baseline(spark, shop_dir):
    holdout_pdf = run(spark, "category_suggestions", shop_dir).dropna(subset="category")
    baseline_accuracy = holdout_pdf.category.value_counts(normalize=True).max()
    assert (
        holdout_pdf.category == holdout_pdf.suggested_category
    ).mean() > baseline_accuracy + 0.3


def test_category_suggestions_handle_mixed_case_and_unicode_names(spark, tmp_path):
    names = {
        1: "red Kettle",
        2: "blue kite",
        3: "red kite",
        4: "小型 чайник",
        5: "  KETTLE ",
        6: "чайник",
        10: "42",
    }
    categories = {
        1: "Kitchen",
        2: "Toys",
        3: "Toys",
        4: "Küche",
        5: "Toys",
        10: "Kitchen",
    }
    products = [
        (product_id, product_id, name, categories.get(product_id), 1.0)
        for product_id, name in names.items()
    ]
    result_df = QUERIES["category_suggestions"](
        spark, write_tables(tmp_path, {"products": products})
    )
    assert_rows_equal(
        result_df, [(5, "Toys", "Kitchen"), (6, None, "Küche"), (10, "Kitchen", "Toys")]
    )


def test_flags_injected_outliers_but_not_normal_discounts(spark):
    normal_orders = [{"unit_price": 20.0 - i % 9, "qty": 1 + i % 4} for i in range(600)]
    outliers = {
        "price_too_high": {"unit_price": 2000.0},
        "price_too_low": {"product_id": 2, "unit_price": 0.5},
        "bulk_quantity": {"unit_price": None, "qty": 250},
        "price_not_positive,quantity_not_positive": {
            "product_id": None,
            "unit_price": 0.0,
            "qty": -1,
        },
    }
    orders_df = make_df(
        spark,
        "order_history",
        make_order_history(
            *outliers.values(), *normal_orders, {"qty": None, "unit_price": None}
        ),
    )
    model = OrderNorms.learn(
        orders_df, make_df(spark, "products", [(1, 2, "Kite", "Toys", 50.0)])
    )
    assert_rows_equal(
        model.flag(orders_df).select("order_id", "reasons"),
        list(enumerate(outliers, start=1)),
    )


def test_outlier_rate_is_low_on_realistic_orders(spark, shop_dir):
    assert (
        0
        < len(run(spark, "unusual_orders", shop_dir))
        < 0.02 * len(order_lines(shop_dir, completed_only=False))
    )


# Maps each predictive model to the start of its holdout period (which it must not see) and its label column.
LEAKAGE_CASES = {
    "cancellation_risk": (datetime(2025, 8, 1), "cancelled"),
    "product_recommendations": (datetime(2025, 8, 1), ""),
    "customer_churn_risk": (datetime(2025, 7, 25), "churned"),
    "demand_forecast": (datetime(2025, 9, 1), "actual_units"),
}


def assert_no_future_leakage(spark, query_name: str, odd_dir: str, tmp_dir) -> None:
    holdout_start, label_col = LEAKAGE_CASES[query_name]
    flipped_statuses = {"completed": "cancelled", "cancelled": "completed"}

    def perturb_row(row: tuple) -> tuple:
        order_id, order_ts, user_id, status, *sale_fields, file_day, line_no = row
        if order_ts and status and order_ts >= holdout_start:
            status = flipped_statuses.get(status.lower(), status)
        return (
            order_id,
            order_ts,
            user_id,
            status,
            *sale_fields,
            file_day + timedelta(9),
            line_no + 9,
        )

    tables = odd_shop()
    perturbed_dir = write_tables(
        tmp_dir,
        tables | {"order_history": list(map(perturb_row, tables["order_history"]))},
    )
    predictions = QUERIES[query_name](spark, odd_dir).drop(label_col).collect()
    assert predictions and np.isfinite([row[-1] for row in predictions]).all()
    assert_rows_equal(
        QUERIES[query_name](spark, perturbed_dir).drop(label_col), predictions
    )


@pytest.fixture(scope="module")
def future_comparisons(request, spark, odd_dir, tmp_path_factory):
    def make_leakage_check(query_name):
        tmp_dir = tmp_path_factory.mktemp(query_name)
        return lambda: assert_no_future_leakage(spark, query_name, odd_dir, tmp_dir)

    yield from start_concurrent_checks(request, make_leakage_check)


@pytest.mark.parametrize("name", LEAKAGE_CASES)
def test_predictions_have_no_target_leakage(request, future_comparisons, name):
    future_comparisons[request.node.name].result()


@pytest.mark.parametrize(
    "name",
    [*LEAKAGE_CASES, "customer_segments", "category_suggestions", "unusual_orders"],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
