"""The nightly jobs: extract to the lake, transform and publish, compose the message.

``lake_extract`` builds the school master and the three rollups from the
sources and replaces their snapshots; ``transform_publish`` builds the mart,
alerts, digest and cleaning report from those snapshots and publishes
them; ``notify`` turns the published digest into the day's message in an
outbox; ``daily_run`` chains the three and stops at the first failure, so
no stage ever runs on stale snapshots.

Every output is a versioned table (see ``sources.store``), so a run that is
stopped anywhere and started again with the same clock ends with exactly
the outputs of one uninterrupted run. The transform materialises the mart
once and derives alerts and digest from the stored copy, which also cuts
the lineage of the later steps.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renewal_radar import schemas
from renewal_radar.operators import alerts as A
from renewal_radar.operators import cleaning, digest, mart, notifications, rollups
from renewal_radar.session import use_utc
from renewal_radar.settings import DEFAULT_SETTINGS, Settings
from renewal_radar.sources import publish
from renewal_radar.sources.database import Database, DatabaseExtract, activity_by_school
from renewal_radar.sources.store import VersionedStore, append_rows
from renewal_radar.sources.tables import Sources

log = logging.getLogger(__name__)

LAKE_TABLE_NAMES = ("school_master", "user_counts", "login_rollup", "study_rollup")
RUN_HISTORY = "run_history"
OUTBOX = "outbox"


class RunStopped(RuntimeError):
    """Raised at a named stop point to interrupt a run (recovery drills)."""


def _stop_check(stop_at: str | None, point: str) -> None:
    if stop_at == point:
        raise RunStopped(f"run stopped at {point}")


@dataclass(frozen=True)
class Folders:
    """Where one deployment keeps its lake and its published outputs."""

    lake: str
    out: str

    @classmethod
    def under(cls, root: str) -> "Folders":
        return cls(lake=f"{root}/lake", out=f"{root}/out")


def lake_builders(sources: Sources) -> dict[str, Callable[[], DataFrame]]:
    """How each lake table is built from the sources."""
    return {
        "school_master": lambda: sources.schools.select(*schemas.SCHOOL_COLUMNS),
        "user_counts": lambda: rollups.user_counts(sources.users),
        "login_rollup": lambda: rollups.login_rollup(sources.logins, sources.users),
        "study_rollup": lambda: rollups.study_rollup(sources.study_sessions, sources.users),
    }


def run_time_text(instant: datetime | None = None) -> str:
    return (instant or datetime.now(tz=timezone.utc)).astimezone(timezone.utc).isoformat()


def lake_extract(
    spark: SparkSession,
    sources: Sources | None,
    lake_root: str,
    run_time: str | None = None,
    builders: dict[str, Callable[[], DataFrame]] | None = None,
    stop_at: str | None = None,
) -> DataFrame:
    """Build and snapshot the four lake tables; return this run's audit rows.

    The tables are built from ``sources``, or as ``builders`` say.
    One table failing (read, build or write) gives an ``error`` audit row
    with ``rows = 0`` and leaves that table's previous snapshot in place;
    the other tables still load. Each audit row joins the run history as soon
    as its table is done, so the history also tells of a run that was stopped.
    """
    use_utc(spark)
    store = VersionedStore(spark, lake_root)
    run_time = run_time or run_time_text()
    builders = builders or lake_builders(sources)
    audit = []
    for name in LAKE_TABLE_NAMES:
        try:
            result = store.write(name, builders[name]())
            store.register(name)
            audit.append((run_time, name, result.rows, "ok", ""))
        except RunStopped:
            raise
        except Exception as exc:  # the run goes on with the other tables
            audit.append((run_time, name, 0, "error", f"{type(exc).__name__}: {exc}"))
        append_rows(spark, f"{lake_root}/{RUN_HISTORY}", audit[-1:], schemas.RUN_HISTORY)
        _stop_check(stop_at, f"extract:{name}")
    return spark.createDataFrame(audit, schemas.RUN_HISTORY)


def database_extract(spark: SparkSession, database: Database, lake_root: str, run_time: str | None = None) -> DataFrame:
    """The extract from a database that does the rollups itself; returns accounts and activity per school.

    The lake tables, the run history and the handling of a failing table are those of
    ``lake_extract``, but no login or study session leaves the database.
    """
    lake_extract(spark, None, lake_root, run_time, DatabaseExtract(spark, database).builders())
    lake = read_lake(spark, lake_root)
    return activity_by_school(lake.user_counts, lake.login_rollup, lake.study_rollup)


def read_run_history(spark: SparkSession, lake_root: str) -> DataFrame:
    return spark.read.schema(schemas.RUN_HISTORY).parquet(f"{lake_root}/{RUN_HISTORY}")


def lake_scan(spark: SparkSession, lake_root: str) -> DataFrame:
    """Register each existing snapshot under its name and count its rows through the view."""
    store = VersionedStore(spark, lake_root)
    counts = []
    for name in LAKE_TABLE_NAMES:
        if store.register(name):
            counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows"))
    if not counts:
        return spark.createDataFrame([], "name string, rows bigint")
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


def read_lake(spark: SparkSession, lake_root: str) -> mart.MartInputs:
    """The four lake snapshots, read by name with their declared schemas."""
    store = VersionedStore(spark, lake_root)
    tables = {name: store.read(name, schemas.LAKE_TABLES[name]) for name in LAKE_TABLE_NAMES}
    return mart.MartInputs(**tables)


def transform_publish(
    spark: SparkSession,
    lake_root: str,
    out_root: str,
    settings: Settings = DEFAULT_SETTINGS,
    stop_at: str | None = None,
) -> DataFrame:
    """Build mart, alerts, digest and cleaning report from the lake and publish each.

    Returns one row per output with its row count. Re-running with the same
    clock replaces every output with identical contents.
    """
    use_utc(spark)
    out = VersionedStore(spark, out_root)
    inputs = read_lake(spark, lake_root)
    mart_written = out.write(publish.MART_PARQUET, mart.mart_from_lake(inputs, settings))
    _stop_check(stop_at, "publish:mart")
    stored_mart = out.read(publish.MART_PARQUET, schemas.MART, path=mart_written.path)
    publish.publish_mart_csv(out, stored_mart, count=False)
    alerts_written = out.write(publish.ALERTS_PARQUET, A.alerts(stored_mart, settings))
    _stop_check(stop_at, "publish:alerts")
    stored_alerts = out.read(publish.ALERTS_PARQUET, schemas.ALERTS, path=alerts_written.path)
    publish.publish_alerts_csv(out, stored_alerts, count=False)
    publish.write_json(out, publish.DIGEST_JSON, digest.daily_digest(stored_mart, stored_alerts, settings))
    report = cleaning.cleaning_report(
        inputs.school_master, inputs.user_counts, inputs.login_rollup, inputs.study_rollup, stored_mart, stored_alerts, settings
    )
    publish.write_json(out, publish.REPORT_JSON, cleaning.report_document(report, settings.run_stamp))
    out.write(publish.QUARANTINE, cleaning.school_quarantine(inputs.school_master, settings), count=False)
    rows = [("mart", mart_written.rows), ("alerts", alerts_written.rows), ("digest", 1), ("transform_report", 1)]
    return spark.createDataFrame(rows, "output string, rows bigint")


def outbox_name(settings: Settings) -> str:
    return f"{OUTBOX}/as_of={settings.as_of_utc.strftime('%Y%m%dT%H%M%S.%f')}"


def notify(spark: SparkSession, out_root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compose the day's message from the published digest and put it in the outbox.

    The outbox keeps one message per clock value: a second run for the same
    ``as_of`` replaces the first.
    """
    out = VersionedStore(spark, out_root)
    message = notifications.digest_message(publish.read_digest(out), settings).select(
        F.lit(settings.run_stamp).alias("as_of"), "text"
    )
    out.write(outbox_name(settings), message, count=False)
    return read_outbox(spark, out_root, settings)


def read_outbox(spark: SparkSession, out_root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return VersionedStore(spark, out_root).read(outbox_name(settings), T.StructType([
        T.StructField("as_of", T.StringType()), T.StructField("text", T.StringType())
    ]))


STAGES = ("extract", "transform", "notify")


def daily_run(
    spark: SparkSession,
    sources: Sources,
    folders: Folders,
    settings: Settings = DEFAULT_SETTINGS,
    run_time: str | None = None,
    stop_at: str | None = None,
) -> DataFrame:
    """Extract, then transform and publish, then notify; later stages are skipped after a failure.

    A stage fails when it raises or, for the extract, when any audit row
    has status ``error``.
    """
    status: dict[str, str] = {}
    failed = False
    for stage in STAGES:
        if failed:
            status[stage] = "skipped"
            continue
        try:
            if stage == "extract":
                audit = lake_extract(spark, sources, folders.lake, run_time, stop_at=stop_at)
                errors = audit.where(F.col("status") != "ok").collect()  # at most one row per lake table
                for row in errors:
                    log.error("%s wasn't loaded: %s", row.table, row.error)
                ok = not errors
            elif stage == "transform":
                transform_publish(spark, folders.lake, folders.out, settings, stop_at=stop_at)
                ok = True
            else:
                notify(spark, folders.out, settings)
                ok = True
        except RunStopped:
            raise
        except Exception:
            log.exception("stage %s failed", stage)
            ok = False
        status[stage] = "ok" if ok else "failed"
        failed = not ok
        _stop_check(stop_at, f"after:{stage}")
    rows = [(stage, i + 1, status[stage]) for i, stage in enumerate(STAGES)]
    return spark.createDataFrame(rows, "stage string, position int, status string")


def published_outputs(spark: SparkSession, out_root: str) -> DataFrame:
    """Row counts of the published mart, alerts (CSV copies) and digest; a missing output raises."""
    out = VersionedStore(spark, out_root)
    mart_df = publish.read_mart_csv(out)
    alerts_df = publish.read_alerts_csv(out)
    digest_df = publish.read_digest(out)
    parts = [
        mart_df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("mart").alias("output"), "rows"),
        alerts_df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("alerts").alias("output"), "rows"),
        digest_df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("digest").alias("output"), "rows"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def published_row_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows of each stored output (mart, alerts, digest, report), as a run leaves them."""
    out = VersionedStore(spark, out_root)
    frames = [
        out.read(publish.MART_PARQUET, schemas.MART).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("mart").alias("output"), "rows"),
        out.read(publish.ALERTS_PARQUET, schemas.ALERTS).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("alerts").alias("output"), "rows"),
        publish.read_digest(out).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("digest").alias("output"), "rows"),
        out.read(publish.REPORT_JSON, fmt="json").agg(F.count(F.lit(1)).alias("rows")).select(F.lit("transform_report").alias("output"), "rows"),
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
