"""CSV and JSON report writers for end users and downstream systems."""

import logging
import uuid
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.storage import Folder, escape_glob

log = logging.getLogger(__name__)

# Standard CSV escapes quotes by doubling them and preserves whitespace. Spark's defaults do neither.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_report(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the folder ``path`` with ``rows`` as CSV, and read them back.

    Every part file has a header. Reading the files in name order preserves the row order.
    """
    log.debug("replace report %s", path)
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(escape_glob(path))
    )


def write_json_documents(rows: DataFrame, path: str, name: Column) -> DataFrame:
    """Write each row to ``<path>/<name>.json``, and read the rows back.

    Names must be unique and contain only letters, digits, ``_`` and ``-``. Documents are written to a
    staging folder and renamed into place only once complete, overwriting any existing file.
    """
    spark = rows.sparkSession
    folder = Folder(spark, path)
    paths = []
    with folder.temporary_subfolder("_staging") as staging:
        # File creation dominates the write time, so spread even a few rows across all tasks.
        repartitioned = rows.withColumn("name", name).repartition(
            spark.sparkContext.defaultParallelism, "name"
        )
        repartitioned.write.mode("append").partitionBy("name").option(
            "ignoreNullFields", False
        ).json(folder / staging)
        for part_file in folder.glob(f"{staging}/name=*/part-*"):
            file_name = f"{part_file.split('/')[1].removeprefix('name=')}.json"
            log.debug("replace document %s", folder / file_name)
            folder.rename(part_file, file_name)
            paths.append(escape_glob(folder / file_name))
    return spark.read.schema(rows.schema).json(paths) if paths else rows.limit(0)


def withdraw_documents(spark: SparkSession, path: str, names: Collection[str]) -> None:
    """Archive the named documents under ``<path>/withdrawn``, skipping any that do not exist."""
    if not names:
        return
    folder = Folder(spark, path)
    archive_dir = f"withdrawn/{datetime.now():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    for name in sorted(set(names).intersection(folder.glob("*"))):
        log.info("withdraw document %s", folder / name)
        folder.make(archive_dir)
        folder.rename(name, f"{archive_dir}/{name}")
