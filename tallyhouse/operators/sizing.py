"""Size shuffle partitions by row count.

Spark sizes a shuffle from session config and compressed bytes. Narrow rows take ten times as much space in a sort
or hash table, and more if the task fans them out, so per-task memory would otherwise grow with the table.
"""

import math

from pyspark.sql import Column, DataFrame

# Session config for the target number of rows per task. Affects memory use and performance, never the result.
ROWS_PER_TASK_KEY = "spark.tallyhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` for a stage of about ``row_count`` rows. Spark does not coalesce these partitions."""
    spark = df.sparkSession
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    required_partitions = math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )
    return df.repartition(max(min_partitions, required_partitions), *keys)
