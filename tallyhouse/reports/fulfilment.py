"""Inventory planning: stock allocation to pending orders, transfers between warehouses and reorders."""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null
from tallyhouse.functions.orders import (
    has_status,
    is_completed,
    order_day,
    ordered_between,
)
from tallyhouse.functions.stock import RESTOCK_THRESHOLD
from tallyhouse.operators.dedup import get_latest_orders, filter_by_order_ids
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.queues import allocate_fifo
from tallyhouse.reports.margins import get_terms_as_of


def get_pending_orders(history: DataFrame) -> DataFrame:
    """Return orders whose latest version is pending and has a product id and a positive quantity."""
    candidate_ids = (
        history.filter(has_status("pending") & all_not_null("order_id"))
        .select("order_id")
        .distinct()
    )
    latest_orders = get_latest_orders(filter_by_order_ids(history, candidate_ids))
    return latest_orders.filter(
        has_status("pending") & all_not_null("product_id") & (F.col("qty") > 0)
    )


def _build_fifo_entry(date_col: str, tiebreak_col: str, warehouse: Column) -> Column:
    """Build a queue entry struct that sorts by ``date_col`` (nulls last), then by ``tiebreak_col``."""
    return F.struct(
        F.col(date_col).isNull().alias("undated"),
        F.col(date_col).alias("dated"),
        F.col(tiebreak_col).alias("number"),
        warehouse.cast("string").alias("warehouse_id"),
    ).alias("entry")


def allocate_open_orders(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Allocate stock FIFO to orders whose latest status is pending: oldest order first, oldest stock first.

    Returns one row per order and allocated inventory line, plus a row with a null inventory line for any
    shortfall.
    """
    demand = get_pending_orders(history).select(
        "product_id",
        F.lit(True).alias("is_demand"),
        F.col("qty").alias("units"),
        _build_fifo_entry("order_date", "order_id", warehouse=F.lit(None)),
    )
    supply = inventory.filter(
        all_not_null("product_id") & (F.col("stock_on_hand") > 0)
    ).select(
        "product_id",
        F.lit(False).alias("is_demand"),
        F.col("stock_on_hand").alias("units"),
        _build_fifo_entry(
            "last_restock_date", "line_no", warehouse=F.col("warehouse_id")
        ),
    )
    return allocate_fifo(demand.unionByName(supply), "product_id").select(
        F.col("demand.number").alias("order_id"),
        F.col("supply.number").alias("stock_line_no"),
        "product_id",
        "supply.warehouse_id",
        "units",
    )


def _positions(inventory: DataFrame) -> DataFrame:
    return (
        inventory.filter(all_not_null("product_id", "warehouse_id", "stock_on_hand"))
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("stock_on_hand").alias("stock"))
    )


def plan_transfers(
    inventory: DataFrame, threshold: int = RESTOCK_THRESHOLD
) -> DataFrame:
    """Plan transfers that replenish warehouses toward ``threshold`` without taking any source below it.

    The largest deficit is matched with the largest surplus first. This prioritizes the worst shortage
    when supply is insufficient and keeps the number of shipments low.
    """
    imbalance = F.abs(F.col("stock") - threshold)
    queue_entries = (
        _positions(inventory)
        .filter(imbalance > 0)
        .select(
            "product_id",
            (F.col("stock") < threshold).alias("is_demand"),
            imbalance.alias("units"),
            F.struct((-imbalance).alias("urgency"), "warehouse_id").alias("entry"),
        )
    )
    allocations = allocate_fifo(queue_entries, "product_id").filter(
        all_not_null("supply")
    )
    return allocations.select(
        "product_id",
        F.col("supply.warehouse_id").alias("from_warehouse"),
        F.col("demand.warehouse_id").alias("to_warehouse"),
        "units",
    )


def apply_transfers(inventory: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return stock per product and warehouse before and after ``transfers``, with total units moved per product."""
    units = F.col("units")
    transfer_legs = F.array(
        F.struct(
            F.col("from_warehouse").alias("warehouse_id"), (-units).alias("change")
        ),
        F.struct(F.col("to_warehouse").alias("warehouse_id"), units.alias("change")),
    )
    net_changes = (
        transfers.select("product_id", F.inline(transfer_legs))
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("change").alias("change"))
    )
    units_moved = transfers.groupBy("product_id").agg(F.sum(units).alias("moved"))
    stock_with_changes = _positions(inventory).join(
        net_changes, ["product_id", "warehouse_id"], "left"
    )
    return lookup(stock_with_changes, units_moved, ["product_id"]).select(
        "product_id",
        "warehouse_id",
        F.col("stock").alias("stock_before"),
        (F.col("stock") + coalesce_zero("change")).alias("stock_after"),
        coalesce_zero("moved").alias("product_units_moved"),
    )


def plan_reorders(
    products: DataFrame,
    inventory: DataFrame,
    history: DataFrame,
    terms: DataFrame,
    as_of: date,
    review_days: int = 7,
    usual_lead_days: int = 14,
    service_level: float = 0.95,
    window_days: int = 56,
) -> DataFrame:
    """Return the products to reorder, with quantity and supplier, based on sales in the last ``window_days``.

    A fixed threshold is too high for slow sellers and far too low for best sellers. Instead, each product's
    order-up-to level is its expected demand over the supplier's lead time and ``review_days``, plus the safety
    stock needed to meet ``service_level``. Units committed to pending orders are added to the reorder quantity.
    If the purchase ``terms`` have no positive lead time, ``usual_lead_days`` is used.

    Every product in the catalog or inventory is considered. A product with no inventory rows has zero stock. One
    whose stock is null in every warehouse is treated as having none and flagged ``stock_unknown`` for a stock count.
    """
    is_recent_sale = (
        is_completed()
        & (F.col("qty") > 0)
        & ordered_between(as_of - timedelta(days=window_days - 1), as_of)
    )
    demand = (
        history.filter(is_recent_sale)
        .groupBy("product_id", order_day())
        .agg(F.sum("qty").cast("double").alias("units"))
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), F.sum(F.pow("units", 2)).alias("squares"))
    )
    pending_demand = (
        get_pending_orders(history)
        .groupBy("product_id")
        .agg(F.sum("qty").alias("promised_units"))
    )
    stock_lines = inventory.select(
        "product_id", "stock_on_hand", F.lit(True).alias("is_stocked")
    )
    stock_totals = (
        stock_lines.unionByName(products.select("product_id"), allowMissingColumns=True)
        .filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            coalesce_zero(F.sum("stock_on_hand")).alias("total_stock"),
            ((F.count("is_stocked") > 0) & (F.count("stock_on_hand") == 0)).alias(
                "stock_unknown"
            ),
        )
    )

    cover_days = (
        F.when(F.col("lead_days") > 0, F.col("lead_days")).otherwise(usual_lead_days)
        + review_days
    )
    mean_demand = F.col("units") / window_days
    demand_variance = F.greatest(
        F.col("squares") / window_days - mean_demand * mean_demand, F.lit(0)
    )
    safety_stock = F.ceil(
        NormalDist().inv_cdf(service_level) * F.sqrt(demand_variance * cover_days)
    )
    target_stock = F.ceil(F.col("units") * cover_days / window_days) + safety_stock
    return (
        stock_totals.join(demand, "product_id", "left")
        .join(pending_demand, "product_id", "left")
        .fillna(0)
        .join(get_terms_as_of(terms, as_of), "product_id", "left")
        .select(
            "product_id",
            "total_stock",
            "promised_units",
            mean_demand.alias("daily_demand"),
            safety_stock.alias("safety_stock"),
            target_stock.alias("target_stock"),
            (
                target_stock
                + F.col("promised_units")
                - F.greatest("total_stock", F.lit(0))
            ).alias("order_units"),
            "stock_unknown",
            cover_days.alias("cover_days"),
            "supplier_id",
        )
        .filter(F.col("order_units") > 0)
    )
