"""Login and study rollups kept current from a stream of activity files.

Activity rows arrive as Parquet files in a folder, read with Structured Streaming. One query
keeps a single number for each account in Spark's state store: how many rows of it have ever
arrived. Both that count and the measures are summed up for each account within every task
before anything is shuffled, so an account with a large share of the activity costs one row a
task, and no activity row moves. An account whose rows so far all came with this batch is new,
which gives exact distinct counts.

No watermark is set, so late rows always count; the state holds one entry per account seen. A
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``) is the right choice when
there are many.

Each batch stores what it adds to the schools that it touches: new users, sums, latest and
earliest instants. Reading adds these changes up, so a batch costs in proportion to what it
brings, not to the number of schools. ``compact_rollup`` folds the changes up to a batch into
one snapshot; later reads start from it and add only the changes after it.

Exactly once: the checkpoint records the files of every batch and the state after it. A batch
that runs again after a stop starts from the state before it, so it stores the same changes as a
new version of the same table, and readers take one version of each.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from renewal_radar import schemas
from renewal_radar.operators import rollups
from renewal_radar.sources.store import VersionedStore

BATCH = "batch-"
SNAPSHOT = "snapshot-"


@dataclass(frozen=True)
class Measure:
    """A value of an activity row, and the aggregate that adds up rows, accounts and batches alike."""

    name: str
    type: str
    of_row: str
    add_up: Callable[[str], Column]


@dataclass(frozen=True)
class RollupKind:
    """How one activity table becomes a per-school rollup."""

    name: str
    source_schema: T.StructType
    measures: tuple[Measure, ...]
    #: The rollup's columns beside ``school_id``, over ``users`` and the measures.
    columns: dict[str, str]

    def added_up(self) -> list[Column]:
        return [m.add_up(m.name).alias(m.name) for m in self.measures]

    @property
    def change_schema(self) -> str:
        return ", ".join(["school_id bigint", "users bigint", *(f"{m.name} {m.type}" for m in self.measures)])


LOGINS = RollupKind(
    name="login_rollup",
    source_schema=schemas.LOGINS,
    measures=(Measure("latest", "timestamp", "last_active", F.max), Measure("earliest", "timestamp", "last_active", F.min)),
    columns={"users_tracked": "users", "school_last_active": "latest", "school_first_active": "earliest"},
)

STUDY = RollupKind(
    name="study_rollup",
    source_schema=schemas.STUDY_SESSIONS,
    measures=(
        Measure("seconds", "bigint", "duration", F.sum),
        Measure("timed", "bigint", "if(duration is null, 0, 1)", F.sum),
        Measure("latest", "timestamp", "created_at", F.max),
    ),
    columns={
        "users_with_study": "users",
        "total_duration_seconds": "seconds",
        "avg_duration_seconds": "if(timed > 0, seconds / timed, null)",
        "last_study_date": "latest",
    },
)


def arrivals(activity: DataFrame, kind: RollupKind) -> DataFrame:
    """The rows of a batch, and for each account among them how many rows of it have ever arrived."""
    rows = activity.select(
        "user_id", F.lit(1).cast("long").alias("rows_now"), F.lit(None).cast("long").alias("rows_ever"),
        *(F.expr(m.of_row).cast(m.type).alias(m.name) for m in kind.measures),
    )
    ever = activity.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows_ever"))
    return rows.unionByName(ever, allowMissingColumns=True)


def school_changes(arrived: DataFrame, users: DataFrame, kind: RollupKind) -> DataFrame:
    """What one batch adds to each school it touches; users who were never seen before count as new."""
    accounts = arrived.groupBy("user_id").agg(F.sum("rows_now").alias("rows_now"), F.max("rows_ever").alias("rows_ever"), *kind.added_up())
    new = (F.col("rows_now") == F.col("rows_ever")).cast("long")
    return accounts.join(rollups.tracked_users(users), "user_id").groupBy("school_id").agg(F.sum(new).alias("users"), *kind.added_up())


def start_rollup_stream(
    spark: SparkSession,
    kind: RollupKind,
    incoming_dir: str,
    users: DataFrame,
    output_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``kind``'s rollup current from files landing in ``incoming_dir``.

    With ``available_now`` the query processes everything that has arrived
    (in batches of ``max_files_per_trigger`` files) and stops; started
    again with the same checkpoint, it resumes with the files that came
    since.
    """
    reader = spark.readStream.schema(kind.source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def store_changes(batch: DataFrame, batch_id: int) -> None:
        changes = school_changes(batch, users, kind)
        VersionedStore(spark, output_root).write(f"{BATCH}{batch_id:012d}", changes, count=False)

    writer = (
        arrivals(reader.parquet(incoming_dir), kind)
        .writeStream.outputMode("update")
        .foreachBatch(store_changes)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName(f"{kind.name}_{uuid.uuid4().hex[:6]}").start()


def _stored(store: VersionedStore, prefix: str) -> dict[int, str]:
    """The newest version of each batch or snapshot, by batch number."""
    names = (name for name in store.names() if name.startswith(prefix))
    return {int(name.removeprefix(prefix)): path for name in names if (path := store.latest(name))}


def _changes(spark: SparkSession, kind: RollupKind, output_root: str) -> tuple[DataFrame, int | None, int | None]:
    """All changes added up by school, the last batch among them, and the last one in the snapshot used."""
    store = VersionedStore(spark, output_root)
    snapshots, batches = _stored(store, SNAPSHOT), _stored(store, BATCH)
    folded = max(snapshots, default=None)
    paths = [path for number, path in batches.items() if folded is None or number > folded]
    if folded is not None:
        paths.append(snapshots[folded])
    changes = spark.read.schema(kind.change_schema).parquet(*paths) if paths else spark.createDataFrame([], kind.change_schema)
    return changes.groupBy("school_id").agg(F.sum("users").alias("users"), *kind.added_up()), max(batches, default=None), folded


def current_rollup(spark: SparkSession, kind: RollupKind, output_root: str) -> DataFrame:
    """The rollup over all batches stored so far: the newest snapshot and the changes after it (empty before the first)."""
    changes, _, _ = _changes(spark, kind, output_root)
    return changes.select("school_id", *(F.expr(value).alias(name) for name, value in kind.columns.items()))


def compact_rollup(spark: SparkSession, kind: RollupKind, output_root: str) -> int | None:
    """Fold all stored changes into one snapshot; returns the last batch folded in.

    Safe to run while the stream runs: batches stored later have higher numbers and are
    added to the snapshot by readers. Nothing is deleted; old changes are simply no longer read.
    """
    changes, last, folded = _changes(spark, kind, output_root)
    if last is not None and last != folded:
        VersionedStore(spark, output_root).write(f"{SNAPSHOT}{last:012d}", changes, count=False)
    return last
