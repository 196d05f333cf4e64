"""Nightly releases: all outputs of a night become visible together.

Each night is built in a folder of its own. Only when all of its outputs are there, a new version
of a small list of releases names that folder. Readers go through the list, so they get the mart,
alerts, digest and report of one night, also while the next is being built. A night that fails
leaves the list, and with it the release before, as it was.

The list holds the latest few nights, which stay readable by their clock. One job publishes at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import ts_literal
from renewal_radar.operators.history import known_at
from renewal_radar.plans import nightly
from renewal_radar.settings import DEFAULT_SETTINGS, Settings
from renewal_radar.sources.store import MissingTableError, VersionedStore
from renewal_radar.sources.tables import Sources

LIST = "releases"
LISTED = "clock timestamp, folder string"


class ExtractFailed(RuntimeError):
    """A lake table of a release couldn't be loaded."""


def sources_at(sources: Sources, clock: datetime, as_of: datetime) -> Sources:
    """The sources as they were at ``clock``, without the activity dated after it and up to ``as_of``."""
    return Sources(
        schools=lambda: sources.schools,
        users=lambda: sources.users,
        logins=lambda: known_at(sources.logins, "last_active", clock, as_of),
        study_sessions=lambda: known_at(sources.study_sessions, "created_at", clock, as_of),
    )


class Releases:
    """The releases under ``root``, of which the latest ``keep`` can be read.

    Folders of releases that are no longer listed are deleted if this object made them. Those of
    earlier jobs stay on disk, named by ``unlisted``, for whoever looks after the storage.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        if keep < 1:
            raise ValueError("keep must be at least 1")
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep
        self._store = VersionedStore(spark, self.root)
        self._nights = VersionedStore(spark, f"{self.root}/nights")
        self._made: set[str] = set()

    def listed(self) -> dict[datetime, str]:
        """The folder of each release that can be read, by its clock, latest first."""
        if not self._store.exists(LIST):
            return {}
        micros = F.unix_micros("clock").alias("micros")
        rows = self._store.read(LIST, LISTED).select(micros, "folder").collect()  # at most ``keep`` rows
        return {_instant(r.micros): r.folder for r in sorted(rows, key=lambda r: -r.micros)}

    def read(self, clock: datetime | None = None) -> VersionedStore:
        """The outputs of the release of ``clock``, or of the latest."""
        found = self.listed()
        folder = next(iter(found.values()), None) if clock is None else found.get(clock)
        if folder is None:
            raise MissingTableError(f"no release {clock or ''} under {self.root}")
        return VersionedStore(self.spark, self._folders(folder).out)

    def publish(self, sources: Sources, settings: Settings = DEFAULT_SETTINGS, stop_at: str | None = None) -> None:
        """Build all outputs at the clock of ``settings``, then make them the release of that clock."""
        folder = uuid.uuid4().hex
        self._made.add(folder)
        try:
            folders = self._folders(folder)
            audit = nightly.lake_extract(self.spark, sources, folders.lake, stop_at=stop_at)
            failed = [r.table for r in audit.where("status != 'ok'").collect()]  # at most one row per lake table
            if failed:
                raise ExtractFailed(f"couldn't load {', '.join(failed)}")
            nightly.transform_publish(self.spark, folders.lake, folders.out, settings, stop_at=stop_at)
            releases = self.listed() | {settings.as_of_utc: folder}
            latest = sorted(releases, reverse=True)[: self.keep]
            rows = self.spark.createDataFrame([(clock, releases[clock]) for clock in latest], LISTED)
            self._store.write(LIST, rows.coalesce(1), count=False)
        finally:
            self._clear()

    def unlisted(self) -> list[str]:
        """Folders of replaced, old or unfinished releases."""
        listed = set(self.listed().values())
        return [self._nights.table_dir(name) for name in self._nights.names() if name not in listed]

    def _folders(self, folder: str) -> nightly.Folders:
        return nightly.Folders.under(self._nights.table_dir(folder))

    def _clear(self) -> None:
        """Delete the folders that this object made and the list doesn't name."""
        context = self.spark.sparkContext
        for folder in self._made - set(self.listed().values()):
            path = context._jvm.org.apache.hadoop.fs.Path(self._nights.table_dir(folder))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(folder)


def _instant(micros: int) -> datetime:
    seconds, rest = divmod(micros, 1_000_000)
    return datetime.fromtimestamp(seconds, tz=timezone.utc).replace(microsecond=rest)


def release_rows(releases: Releases) -> DataFrame:
    """Rows of each output of every release that can be read, read back: clock, output, rows, is_current."""
    parts = []
    for i, clock in enumerate(releases.listed()):
        counts = nightly.published_row_counts(releases.spark, releases.read(clock).root)
        parts.append(counts.select(ts_literal(clock).alias("clock"), "output", "rows", F.lit(i == 0).alias("is_current")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
