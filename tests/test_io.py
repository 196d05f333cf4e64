"""Versioned tables, exports, run history, restarts and failure handling."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from renewal_radar import schemas
from renewal_radar.operators import alerts as A
from renewal_radar.operators import mart as M
from renewal_radar.plans import nightly
from renewal_radar.sources import publish
from renewal_radar.sources.store import MissingTableError, VersionedStore
from renewal_radar.sources.tables import read_sources
from tables import schools


def test_write_replaces_whole_table(spark, scratch):
    store = VersionedStore(spark, scratch)
    store.write("t", spark.range(5))
    store.write("t", spark.range(3))
    assert store.read("t").count() == 3
    assert len(store.versions("t")) == 2


def test_failed_write_keeps_previous_version(spark, scratch):
    store = VersionedStore(spark, scratch)
    store.write("t", spark.range(4))
    bad = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert store.read("t").count() == 4
    assert len(store.versions("t")) == 1


def test_missing_table_raises(spark, scratch):
    with pytest.raises(MissingTableError):
        VersionedStore(spark, scratch).read("absent")


def test_mart_csv_round_trip(spark, sf0001, scratch):
    s = read_sources(spark, sf0001)
    mart = M.school_mart(s.schools, s.users, s.logins, s.study_sessions)
    store = VersionedStore(spark, scratch)
    result = publish.publish_mart_csv(store, mart)
    back = publish.read_mart_csv(store)
    assert result.rows == mart.count() == back.count()
    assert back.schema == schemas.MART
    # empty text reads back as NULL; everything else is the same
    normalized = mart.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in mart.dtypes])
    assert normalized.exceptAll(back).count() == 0 and back.exceptAll(normalized).count() == 0


def test_csv_quotes_commas_and_line_breaks(spark, scratch):
    # made-up names with a comma, a quote, a line break and padding
    df = schools(spark, [{"id": 1, "name": 'SD "Bintang", Kota\nBaru'}, {"id": 2, "name": "  padded  "}])
    store = VersionedStore(spark, scratch)
    publish.write_csv(store, "s", df)
    back = store.read("s", schemas.SCHOOLS, fmt="csv", options=publish.CSV_READ_OPTIONS)
    assert {r.id: r.name for r in back.collect()} == {1: 'SD "Bintang", Kota\nBaru', 2: "  padded  "}


def test_empty_alerts_give_header_only_csv(spark, scratch):
    store = VersionedStore(spark, scratch)
    empty = spark.createDataFrame([], schemas.ALERTS)
    publish.publish_alerts_csv(store, empty)
    path = store.latest(publish.ALERTS_CSV)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.strip() == ",".join(schemas.PUBLISHED_ALERT_COLUMNS)


def test_extract_records_failed_table_and_goes_on(spark, sf0001, scratch):
    s = read_sources(spark, sf0001)
    lake = f"{scratch}/lake"
    nightly.lake_extract(spark, s, lake, run_time="r1")
    builders = nightly.lake_builders(s)
    builders["login_rollup"] = lambda: spark.read.parquet(f"{scratch}/no_such_table.parquet")
    audit = {r.table: r for r in nightly.lake_extract(spark, s, lake, run_time="r2", builders=builders).collect()}
    assert audit["login_rollup"].status == "error" and audit["login_rollup"].rows == 0 and audit["login_rollup"].error
    assert all(audit[t].status == "ok" for t in ("school_master", "user_counts", "study_rollup"))
    history = nightly.read_run_history(spark, lake)
    assert history.count() == 8
    assert history.where("status = 'error'").count() == 1
    # the previous snapshot of the failed table is still readable
    assert VersionedStore(spark, lake).read("login_rollup").count() > 0


def test_daily_run_stops_after_failed_extract(spark, sf0001, scratch):
    s = read_sources(spark, sf0001)
    unreadable = s.logins.select("user_id", F.raise_error(F.lit("unreadable")).cast("timestamp").alias("last_active"))
    broken = s.__class__(schools=s.schools, users=s.users, logins=unreadable, study_sessions=s.study_sessions)
    folders = nightly.Folders.under(scratch)
    stages = {r.stage: r.status for r in nightly.daily_run(spark, broken, folders).collect()}
    assert stages == {"extract": "failed", "transform": "skipped", "notify": "skipped"}
    assert not VersionedStore(spark, folders.out).exists(publish.MART_PARQUET)


def test_rerun_after_stop_equals_one_clean_run(spark, sf0001, scratch):
    s = read_sources(spark, sf0001)
    clean = nightly.Folders.under(f"{scratch}/clean")
    nightly.daily_run(spark, s, clean)
    for point in ("extract:user_counts", "after:extract", "publish:mart", "publish:alerts", "after:transform"):
        folders = nightly.Folders.under(f"{scratch}/{point.replace(':', '_')}")
        with pytest.raises(nightly.RunStopped):
            nightly.daily_run(spark, s, folders, stop_at=point)
        nightly.daily_run(spark, s, folders)
        a = VersionedStore(spark, clean.out)
        b = VersionedStore(spark, folders.out)
        for name, schema in ((publish.MART_PARQUET, schemas.MART), (publish.ALERTS_PARQUET, schemas.ALERTS)):
            x, y = a.read(name, schema), b.read(name, schema)
            assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, (point, name)
        assert nightly.read_outbox(spark, folders.out).count() == 1


def test_outbox_keeps_one_message_per_clock(spark, sf0001, scratch):
    s = read_sources(spark, sf0001)
    folders = nightly.Folders.under(scratch)
    nightly.daily_run(spark, s, folders)
    nightly.notify(spark, folders.out)
    box = nightly.read_outbox(spark, folders.out).collect()
    assert len(box) == 1 and box[0].as_of == "2024-01-31T12:00:00+00:00"


def test_lake_scan_skips_missing_snapshots(spark, sf0001, scratch):
    s = read_sources(spark, sf0001)
    store = VersionedStore(spark, scratch)
    store.write("school_master", s.schools)
    rows = {r.name: r.rows for r in nightly.lake_scan(spark, scratch).collect()}
    assert rows == {"school_master": 150}


def test_published_scan_fails_on_missing_output(spark, scratch):
    with pytest.raises(MissingTableError):
        nightly.published_outputs(spark, scratch)


def test_transform_publish_outputs(spark, sf0001, scratch):
    s = read_sources(spark, sf0001)
    folders = nightly.Folders.under(scratch)
    nightly.lake_extract(spark, s, folders.lake)
    counts = {r.output: r.rows for r in nightly.transform_publish(spark, folders.lake, folders.out).collect()}
    mart = M.school_mart(s.schools, s.users, s.logins, s.study_sessions)
    assert counts == {"mart": mart.count(), "alerts": A.alerts(mart).count(), "digest": 1, "transform_report": 1}
    out = VersionedStore(spark, folders.out)
    report = out.read(publish.REPORT_JSON, fmt="json").collect()[0]
    assert report.mart_rows == counts["mart"] and report.alerts_rows == counts["alerts"]
    digest_row = publish.read_digest(out).collect()[0]
    assert digest_row.generated_at == "2024-01-31T12:00:00+00:00"
    assert len(digest_row.top_alerts) == min(10, counts["alerts"])
    stamps = out.read(publish.MART_PARQUET).select("mart_updated_at").distinct().collect()
    assert [r[0] for r in stamps] == ["2024-01-31T12:00:00+00:00"]


def test_command_line_daily_run(spark, sf0001, scratch):
    from renewal_radar.plans import cli

    assert cli.main(["daily", "--sources", sf0001, "--root", scratch, "--as-of", "2024-01-31T12:00:00+00:00"]) == 0
    assert nightly.read_outbox(spark, f"{scratch}/out").count() == 1
    assert cli.main(["transform", "--root", scratch]) == 0
