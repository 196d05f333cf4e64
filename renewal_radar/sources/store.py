"""Versioned table folders: whole-table replacement that a stopped run cannot corrupt.

A table ``name`` lives in ``<root>/<name>/``. Every write goes to a new
sub-folder ``v=<sortable id>``, and Spark's job commit drops a ``_SUCCESS``
marker there only when all tasks have finished. Versions are numbered on
from the highest there is, whatever the clock says, and a read takes the
highest that carries the marker. So:

* a write replaces the table as a whole (a second run leaves no rows of the first);
* a write that fails, or a run stopped mid-write, leaves the previous
  version readable and unchanged, and no partial file is ever visible;
* nothing is deleted except this run's own unfinished version folder.

File-system calls go through Hadoop's ``FileSystem`` so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="
COMMIT_MARKER = "_SUCCESS"

# CSV dialect of the published files: header line, comma separated, quotes
# doubled inside quoted fields, white space kept, NULL as an empty field,
# timestamps as ISO-8601 text with offset.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class MissingTableError(FileNotFoundError):
    """A table has no committed version."""


@dataclass(frozen=True)
class WriteResult:
    path: str
    rows: int | None


class VersionedStore:
    """Named tables under one root folder, each write a new committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths --------------------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _all_versions(self, name: str) -> list[str]:
        folder = self._Path(self.table_dir(name))
        if not self._fs.exists(folder):
            return []
        found = [s.getPath().getName() for s in self._fs.listStatus(folder) if s.isDirectory()]
        return sorted(leaf for leaf in found if leaf.startswith(VERSION_PREFIX))

    def versions(self, name: str) -> list[str]:
        """Committed versions of ``name``, oldest first."""
        folder = self.table_dir(name)
        return [v for v in self._all_versions(name) if self._fs.exists(self._Path(f"{folder}/{v}", COMMIT_MARKER))]

    def _next_version(self, name: str) -> str:
        """A number above all there are, and a random part that keeps two writers apart."""
        last = max((int(v[len(VERSION_PREFIX) :].partition("-")[0]) for v in self._all_versions(name)), default=0)
        return f"{VERSION_PREFIX}{last + 1:020d}-{uuid.uuid4().hex[:8]}"

    def latest(self, name: str) -> str | None:
        found = self.versions(name)
        return f"{self.table_dir(name)}/{found[-1]}" if found else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def names(self) -> list[str]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory())

    # -- writing ------------------------------------------------------------------------
    def write(
        self, name: str, df: DataFrame, fmt: str = "parquet", options: dict | None = None, count: bool = True
    ) -> WriteResult:
        """Write ``df`` as a new version of ``name`` and return its path and row count.

        The row count is taken from the committed files, so a stage that Spark
        re-ran after losing an executor cannot inflate it. For Parquet this
        reads only the file footers. With ``count=False`` it is skipped (None).
        """
        path = f"{self.table_dir(name)}/{self._next_version(name)}"
        writer = df.write.mode("errorifexists").format(fmt)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        try:
            writer.save(path)
        except BaseException:
            self._discard(path)
            raise
        return WriteResult(path, self._count(path, df, fmt, options) if count else None)

    def _count(self, path: str, df: DataFrame, fmt: str, options: dict | None) -> int:
        reader = self.spark.read.format(fmt)
        if fmt != "parquet":
            reader = reader.schema(df.schema)
            read_options = dict(options or {})
            if fmt == "csv":
                read_options["multiLine"] = "true"
            for key, value in read_options.items():
                reader = reader.option(key, value)
        return reader.load(path).count()

    def _discard(self, path: str) -> None:
        """Remove an unfinished version folder this store has just started."""
        p = self._Path(path)
        if self._fs.exists(p) and not self._fs.exists(self._Path(p, COMMIT_MARKER)):
            self._fs.delete(p, True)

    # -- reading ------------------------------------------------------------------------
    def read(
        self,
        name: str,
        schema: T.StructType | None = None,
        fmt: str = "parquet",
        options: dict | None = None,
        path: str | None = None,
    ) -> DataFrame:
        """The newest version of ``name``, or the one that a write returned as ``path``."""
        path = path or self.latest(name)
        if path is None:
            raise MissingTableError(f"no committed version of {name!r} under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load(path)

    def register(self, name: str, view: str | None = None) -> bool:
        """Expose the newest version of ``name`` as a temp view; False when there is none."""
        path = self.latest(name)
        if path is None:
            return False
        self.spark.read.parquet(path).createOrReplaceTempView(view or name)
        return True


def append_rows(spark: SparkSession, path: str, rows: list[tuple], schema: T.StructType) -> None:
    """Append a few audit rows to an append-only Parquet table (earlier files are never touched)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the session's shared work folder."""
    from renewal_radar.session import work_dir

    return f"{work_dir(spark)}/{label}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
