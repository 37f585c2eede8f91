import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.running import MAX_WINDOW_ROWS_KEY
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.landing import LandingArchive
from tests.shops import (
    make_landing_tables,
    make_small_shop_files,
    extreme_shop,
    odd_shop,
    write_tables,
)

# The tests run thousands of tiny jobs, for which an optimising JIT compiler and a large heap cost more than they save.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving time, to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark) -> SparkSession:
    """Create a session that forces large-data plans: no auto-broadcast or partition coalescing, and a low window row limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(MAX_WINDOW_ROWS_KEY, "4")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse in the ``out`` directory under the test's temporary path."""
    return Warehouse(spark, str(tmp_path / "out"))


@pytest.fixture
def deliver(spark, tmp_path_factory) -> Callable[..., LandingArchive]:
    """Return a factory for landing zones of the small shop's files. Overrides add or replace files; None omits one."""

    def make_landing_archive(
        overrides: dict[str, list[str] | None] | None = None,
    ) -> LandingArchive:
        files = {
            name: lines
            for name, lines in (make_small_shop_files() | (overrides or {})).items()
            if lines is not None
        }
        return LandingArchive(
            spark,
            write_tables(
                tmp_path_factory.mktemp("landing"), make_landing_tables(files)
            ),
        )

    return make_landing_archive


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path to a realistic dataset with about 40,000 order lines."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return the path to a small edge-case dataset with many nulls, ties, duplicates and malformed lines."""
    return write_tables(tmp_path_factory.mktemp("odd_shop"), odd_shop())


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("extreme_shop"), extreme_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the path to a dataset with empty tables and header-only landing files."""
    return write_tables(
        tmp_path_factory.mktemp("empty_shop"),
        {"landing_files": odd_shop()["landing_files"]},
    )
