"""Streaming ingestion that validates, enriches and stores order files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.feeds import ORDERS
from tallyhouse.functions.file_names import is_feed_file
from tallyhouse.functions.orders import order_day
from tallyhouse.operators.enrich import enrich_orders
from tallyhouse.plans.imports import load_dimensions
from tallyhouse.plans.intake import open_order_files, quarantining
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming.job import StreamJob

_KNOWN_COLUMNS = (
    "order_id bigint, order_date timestamp_ntz, user_id bigint, order_status string, product_id bigint, "
    "product_name string, category string, qty double, unit_price double, order_total double, "
    "stock_on_hand bigint, _source string, line_no bigint, order_day date"
)


class OrderIngest(StreamJob):
    """Ingest completed order lines into the ``orders`` table, with the same enrichment as the batch load.

    The table is partitioned by micro-batch, then by order day, so late-arriving lines never overwrite a day's
    existing data and a replayed batch overwrites only its own output. Invalid lines are written to the
    ``quarantine`` table. The product and inventory dimensions are loaded when the job starts.
    """

    def __init__(self, landing: Landing, folder: str):
        super().__init__(landing.spark, folder)
        self._landing = landing
        self.warehouse = Warehouse(self.spark, folder)

    def writers(self) -> dict[str, DataStreamWriter]:
        products, inventory = load_dimensions(self._landing, self.warehouse, "replace")

        def ingest_batch(batch: DataFrame, batch_id: int) -> None:
            lines = open_order_files(
                self._landing.narrowed_to(batch), is_feed_file(ORDERS)
            )
            with quarantining([lines], self.warehouse, f"batch_{batch_id}"):
                orders = lines.good().withColumn("order_day", order_day())
                enriched = enrich_orders(
                    orders, products, inventory, lines.sample("product_id")
                )
                self.warehouse.write_partition(
                    "orders", f"batch_id={batch_id}", enriched, "order_day"
                )

        return {"orders": self._each_batch(self._landing.arrivals(), ingest_batch)}

    def read(self) -> DataFrame:
        """Return the ingested orders. To include extra source columns, read the table from ``warehouse``."""
        return self.warehouse.read_or_empty("orders", _KNOWN_COLUMNS).drop("batch_id")
