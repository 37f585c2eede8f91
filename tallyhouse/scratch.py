"""Working space that outlives executors: the shared folder named by ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import LoadError
from tallyhouse.storage import Folder, escape_glob

_active_scratch_space: ContextVar[str | None] = ContextVar(
    "open_scratch_space", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode may fall back to a folder in the SQL warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise LoadError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tallyhouse-scratch"
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active ``scratch_space``, or directly under the scratch root if there is none."""
    return f"{_active_scratch_space.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch files in a temporary folder that is deleted on exit.

    DataFrames built inside the block must also be written or collected inside it.
    """
    root = Folder(spark, get_scratch_root(spark))
    with root.temporary_subfolder("run") as name:
        token = _active_scratch_space.set(root / name)
        try:
            yield
        finally:
            _active_scratch_space.reset(token)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to reuse a result or truncate lineage in a loop.

    Unlike a cache, the table survives executor loss. Unlike ``checkpoint()``, it supports column pruning
    and has size statistics, which Spark uses to decide whether to broadcast it.
    ``compression`` overrides the session's Parquet codec.
    """
    return _write_and_read_back(
        new_scratch_path(rows.sparkSession, "table"), rows, compression
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "table")
    with scratch_space(spark):
        return _write_and_read_back(path, compute())


def _write_and_read_back(
    path: str, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
