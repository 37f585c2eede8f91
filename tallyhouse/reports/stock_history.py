"""Reports on historical stock levels and their relation to orders.

Joining orders to inventory on product and then filtering by time would cause a many-to-many row explosion
for best sellers. These reports align both on a single timeline and use running sums instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import coalesce_zero, all_not_null, sum_or_zero
from tallyhouse.functions.orders import is_completed, month_label, order_day
from tallyhouse.functions.stock import RESTOCK_THRESHOLD, stock_status
from tallyhouse.operators.as_of import lookup_as_of, build_timelines
from tallyhouse.operators.calendar import fill_gaps
from tallyhouse.operators.dedup import deduplicate_catalog
from tallyhouse.operators.joins import lookup, left_join_for_aggregation, salt_hot_keys
from tallyhouse.operators.running import running_sums
from tallyhouse.operators.sizing import repartition_by_row_count

POSITION_KEY = ["product_id", "warehouse_id"]


def get_daily_stock_counts(inventory_history: DataFrame) -> DataFrame:
    """Return the last ``stock`` count per product and warehouse for each day on which it was counted."""
    return (
        inventory_history.filter(all_not_null(*POSITION_KEY, "stock_on_hand"))
        .groupBy(*POSITION_KEY, "file_day")
        .agg(F.max_by("stock_on_hand", "line_no").alias("stock"))
    )


def stock_changes(inventory_history: DataFrame) -> DataFrame:
    """Compute the change each count makes to its product's ``stock`` and number of reporting ``warehouses``."""
    prev_stock = F.lag("stock").over(
        Window.partitionBy(*POSITION_KEY).orderBy("file_day")
    )
    return get_daily_stock_counts(inventory_history).select(
        "product_id",
        F.col("file_day").alias("day"),
        prev_stock.isNull().cast("bigint").alias("warehouses"),
        (F.col("stock") - coalesce_zero(prev_stock)).alias("stock"),
    )


def stock_as_of_order(orders: DataFrame, inventory_history: DataFrame) -> DataFrame:
    """Join completed order lines to the stock as of their order day, summing each warehouse's latest count.

    Order lines are shuffled once by product, with hot keys salted by line number. This co-locates duplicate
    lines with their product's stock levels. The partition count scales with the row count.
    """
    order_lines = orders.filter(is_completed()).select(
        "file_day", "line_no", "order_id", "product_id", order_day().alias("order_day")
    )
    running_window = Window.partitionBy("product_id").orderBy("day")
    stock_levels = (
        stock_changes(inventory_history)
        .groupBy("product_id", "day")
        .agg(
            *[
                F.sum(F.sum(name)).over(running_window).alias(name)
                for name in ("warehouses", "stock")
            ]
        )
    )
    join_keys = ["product_id", "_salt"]
    salted_lines, replicated_timelines = salt_hot_keys(
        order_lines,
        build_timelines(stock_levels, "product_id"),
        join_keys[:1],
        F.xxhash64("line_no"),
        orders,
    )
    row_count = orders.count() + inventory_history.count()
    return (
        repartition_by_row_count(salted_lines, row_count, *join_keys)
        .distinct()
        .join(
            repartition_by_row_count(replicated_timelines, row_count, *join_keys).hint(
                "merge"
            ),
            join_keys,
            "left",
        )
        .withColumn("level", lookup_as_of("order_day"))
        .selectExpr(
            *order_lines.columns,
            "coalesce(level.warehouses, 0) AS warehouse_count",
            "level.stock AS stock_then",
        )
    )


def compute_units_since_restock(inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the units of each inventory row's product sold since that row's last restock.

    Orders have no warehouse ID, so each order counts toward every inventory row for its product.
    """
    positions = inventory.filter(
        all_not_null("product_id", "last_restock_date")
    ).withColumnRenamed("last_restock_date", "moment")
    restock_ts = F.col("moment")
    # Aggregate orders by day, except on dates where a restock timestamp has a time component.
    intraday_dates = (
        positions.filter(restock_ts != restock_ts.cast("date"))
        .agg(F.collect_set(restock_ts.cast("date")))
        .first()[0]
    )
    order_ts = F.when(order_day().isin(intraday_dates), F.col("order_date")).otherwise(
        order_day()
    )
    sales = orders.filter(
        is_completed() & all_not_null("product_id", "order_date")
    ).select(
        "product_id", order_ts.alias("moment"), F.lit(False).alias("is_restock"), "qty"
    )
    restocks = positions.select(
        "product_id", restock_ts, F.lit(True).alias("is_restock")
    )
    timeline = (
        sales.unionByName(restocks, allowMissingColumns=True)
        .groupBy("product_id", "moment")
        .agg(
            F.count_if(~F.col("is_restock")).alias("orders"),
            sum_or_zero("qty").alias("units"),
            F.max("is_restock").alias("is_restock"),
        )
    )
    sales_since_restock = running_sums(
        timeline, ["product_id"], [F.desc("moment")], "orders", "units"
    ).filter("is_restock")
    return lookup(positions, sales_since_restock, ["product_id", "moment"]).select(
        "line_no",
        *POSITION_KEY,
        "stock_on_hand",
        F.col("running_orders").alias("order_count"),
        F.col("running_units").alias("units_sold"),
    )


def find_low_stock_episodes(inventory_history: DataFrame) -> DataFrame:
    """Find runs of consecutive stock counts at or below the restock threshold, per product and warehouse.

    ``recovered`` is the date of the first count after the episode, or null if the episode is ongoing.
    """
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("file_day")
    is_low_stock = F.col("stock") <= RESTOCK_THRESHOLD
    return (
        get_daily_stock_counts(inventory_history)
        .withColumns(
            {
                "episode": F.count_if(~is_low_stock).over(position_window),
                "next_count": F.lead("file_day").over(position_window),
            }
        )
        .filter(is_low_stock)
        .groupBy(*POSITION_KEY, "episode")
        .agg(
            F.min("file_day").alias("started"),
            F.max_by("next_count", "file_day").alias("recovered"),
            F.count("*").alias("low_counts"),
            F.min("stock").alias("lowest_stock"),
            stock_status(F.min("stock")).alias("worst_status"),
        )
        .drop("episode")
    )


def compute_inventory_turnover(
    orders: DataFrame, inventory_history: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly inventory turnover (units sold / mean stock) and days of stock per category.

    Each position's count is forward-filled until its next count, so a category's daily stock is a running sum of
    stock deltas. Days before a position's first count are backfilled with that count. ``counted_share`` shows how
    much of the result is observed rather than backfilled: the mean share of positions counted by each day.
    """
    valid_orders = orders.filter(
        is_completed() & (F.col("qty") > 0) & all_not_null("product_id", "order_date")
    )
    stock_deltas = stock_changes(inventory_history).selectExpr(
        "product_id",
        "day",
        "warehouses AS positions",
        "if(warehouses = 1, stock, 0) AS opening",
        "if(warehouses = 0, stock, 0) AS moved",
    )
    sales = valid_orders.select("product_id", order_day().alias("day"), "qty")
    movements = sales.unionByName(stock_deltas, allowMissingColumns=True)
    daily_totals = (
        left_join_for_aggregation(
            movements,
            deduplicate_catalog(products, "category"),
            ["product_id"],
            by=["day"],
        )
        .groupBy("category", "day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("qty", "positions", "opening", "moved")
            ]
        )
    )
    category_window = Window.partitionBy("category")
    running_window = category_window.orderBy("day")
    units, mean_stock = F.sum("qty"), F.avg("stock")
    return (
        fill_gaps(daily_totals, ["category"], "day", "day")
        .withColumn(
            "stock",
            F.sum("opening").over(category_window)
            + F.sum("moved").over(running_window),
        )
        .withColumn(
            "counted",
            F.try_divide(
                F.sum("positions").over(running_window),
                F.sum("positions").over(category_window),
            ),
        )
        .groupBy(month_label("day").alias("order_month"), "category")
        .agg(
            units.alias("units_sold"),
            mean_stock.alias("mean_stock"),
            F.when(mean_stock > 0, units / mean_stock).alias("turnover"),
            F.when(
                (mean_stock > 0) & (units > 0), mean_stock * F.count("*") / units
            ).alias("days_of_stock"),
            F.avg("counted").alias("counted_share"),
        )
    )
