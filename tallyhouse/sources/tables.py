"""Readers for the shop's typed tables, each stored as a ``<name>.parquet`` file or folder in one data folder.

A load's output folder can also be used as a data folder for the tables that the load writes.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import LoadError
from tallyhouse.storage import Folder, escape_glob

SCHEMAS = {
    "order_history": (
        "order_id bigint, order_date timestamp_ntz, user_id bigint, order_status string, product_id bigint, "
        "qty bigint, unit_price double, file_day date, line_no bigint"
    ),
    "products": "line_no bigint, product_id bigint, product_name string, category string, price double",
    "inventory": (
        "line_no bigint, product_id bigint, warehouse_id string, stock_on_hand bigint, last_restock_date timestamp_ntz"
    ),
    "inventory_history": (
        "product_id bigint, warehouse_id string, stock_on_hand bigint, last_restock_date timestamp_ntz, "
        "file_day date, line_no bigint"
    ),
    "purchase_terms": (
        "line_no bigint, product_id bigint, valid_from date, supplier_id bigint, unit_cost double, lead_days bigint"
    ),
    "landing_files": "file_name string, header string, landed_at timestamp_ntz",
    "landing_lines": "line_no bigint, file_name string, csv_line string",
}

# Maps source table names to their names in a load's output folder.
LOADED_TABLES = {
    "order_history": "order_lines",
    "products": "products",
    "inventory": "inventory",
}

# Approximate micro-batch size limit for a stream that is catching up on a large backlog.
MAX_BATCH_BYTES = 256 * 1024**3


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. The explicit ``limit(0)`` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def _find_table_entry(spark: SparkSession, data_dir: str, name: str) -> str:
    folder = Folder(spark, data_dir)
    for entry in filter(None, [f"{name}.parquet", LOADED_TABLES.get(name)]):
        if folder.exists(entry):
            return entry
    raise LoadError(f"{folder.path} has no table {name}")


def _restore_column_order(df: DataFrame, name: str) -> DataFrame:
    """Restore the schema's column order, since Spark moves partition columns to the end."""
    columns = [column.split()[0] for column in SCHEMAS[name].split(",")]
    return df if df.columns == columns else df.select(columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema, which avoids a schema inference job."""
    path = escape_glob(f"{data_dir}/{_find_table_entry(spark, data_dir, name)}")
    return _restore_column_order(spark.read.schema(SCHEMAS[name]).parquet(path), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream: existing rows first, then rows from newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    entry = _find_table_entry(spark, data_dir, name)
    # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
    pattern = f"{{{entry}}}" if entry.endswith(".parquet") else entry
    return _restore_column_order(
        reader.parquet(f"{escape_glob(str(data_dir))}/{pattern}"), name
    )
