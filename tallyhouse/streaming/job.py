"""Base class for streaming jobs, handling table locations, checkpoints and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.scratch import scratch_space
from tallyhouse.sinks.versioned import AppendTable, KeyedTable
from tallyhouse.streaming.day_log import DayLog, KeyedDayLog

# Without a watermark, state is never evicted and outgrows the heap, so use RocksDB with changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A streaming query copies them at startup."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job with its tables and checkpoints in ``folder``. A new instance resumes from those checkpoints.

    Each micro-batch reads the job's tables as of the previous batch and writes under its own batch ID, so
    replaying a batch after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, configured except for the trigger and checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output written so far."""

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        with _use_state_store_defaults(self.spark):
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .start()
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _each_batch(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        """Build an update-mode writer that calls ``batch_handler`` per micro-batch, then cleans up scratch files."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                batch_handler(batch, batch_id)

        return stream.writeStream.outputMode("update").foreachBatch(process_batch)

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def _keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _day_log(self, name: str, schema: str, day: str = "day") -> DayLog:
        return DayLog(self.spark, f"{self.folder}/{name}", schema, day)

    def _keyed_day_log(
        self, name: str, schema: str, keys: Sequence[str], day: str = "day"
    ) -> KeyedDayLog:
        return KeyedDayLog(self.spark, f"{self.folder}/{name}", schema, keys, day)
