"""File listing and rename operations for Hadoop-compatible storage (HDFS, S3, GCS, local disk).

PySpark has no API for these operations, so all Hadoop FileSystem calls are isolated in this module.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class FileInfo:
    name: str
    modified_utc: datetime


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory whose entries are addressed by relative path. ``folder / name`` returns an entry's full path."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._make_path = self._hadoop.Path
        hadoop_path = self._make_path(str(path))
        self._files = hadoop_path.getFileSystem(self._settings)
        self.path: str = self._files.makeQualified(hadoop_path).toString()
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._make_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def glob(self, pattern: str) -> Iterator[str]:
        """Yield the relative paths of entries matching ``pattern``."""
        for status in (
            self._files.globStatus(
                self._make_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        ):
            yield status.getPath().toString().removeprefix(f"{self.path}/")

    def names_in(self, subfolder: str, pattern: str) -> list[str]:
        """Return the base names of entries in ``subfolder`` matching ``pattern``."""
        return [
            name.rpartition("/")[2]
            for name in self.glob(f"{escape_glob(subfolder)}/{pattern}")
        ]

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def list_files(self) -> list[FileInfo]:
        """List the files in this directory (non-recursive)."""
        return [
            FileInfo(
                status.getPath().getName(),
                _EPOCH + timedelta(milliseconds=status.getModificationTime()),
            )
            for status in self._files.listStatus(self._at(""))
            if status.isFile()
        ]

    def rename(self, source: str, target: str) -> None:
        """Rename a file, overwriting the target if it exists."""
        if not self._files.rename(self._at(source), self._at(target)):
            # HDFS and object stores cannot rename onto an existing file, so fall back to a copy.
            delete_source, overwrite = False, True
            self._hadoop.FileUtil.copy(
                self._files,
                self._at(source),
                self._files,
                self._at(target),
                delete_source,
                overwrite,
                self._settings,
            )

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        if not self.exists(name):
            self._files.mkdirs(self._at(name))
            self._made.add(name)

    def remove_if_own(self, name: str) -> None:
        """Delete a subdirectory only if this instance created it."""
        if name in self._made:
            self._files.delete(self._at(name), True)
            self._made.remove(name)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its name and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self.remove_if_own(name)
