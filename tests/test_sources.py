"""Reading sources strictly, versions without a clock, and what the run history keeps."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from renewal_radar import queries, schemas
from renewal_radar.operators.cleaning import coerce_timestamps
from renewal_radar.plans import nightly
from renewal_radar.settings import Settings
from renewal_radar.sources.store import VersionedStore
from renewal_radar.sources.tables import MissingColumnError, Sources, conform, read_sources
from tables import AS_OF, logins, schools, sessions, users

NOON = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)


@pytest.fixture()
def jakarta(spark):
    """A session whose zone is seven hours ahead of UTC."""
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_column_names_match_in_any_case(spark):
    upper = users(spark, [(1, 2, 1, True, False, NOON)])
    upper = upper.toDF(*[c.upper() for c in upper.columns])
    assert tuple(conform(upper, schemas.USERS).first())[:5] == (1, 2, 1, True, False)


def test_missing_column_raises(spark, scratch):
    schools(spark, [{"id": 1}]).drop("is_delete").write.parquet(f"{scratch}/schools.parquet")
    with pytest.raises(MissingColumnError, match="is_delete"):
        read_sources(spark, scratch).schools


def test_values_without_a_zone_are_utc_in_any_session(jakarta):
    texts = ["2024-01-31 12:00:00", "2024-01-31T12:00:00", "2024-01-31T19:00:00+07:00", "2024-01-31 12:00:00Z", "2024-01-31", "12:34:56", "31/01/2024", "", None]
    df = jakarta.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = coerce_timestamps(df, ["t"]).orderBy("i").select(F.unix_seconds("t")).collect()
    noon = int(NOON.timestamp())
    assert [r[0] for r in got] == [noon, noon, noon, noon, noon - 12 * 3600, None, None, None, None]
    zoneless = jakarta.sql("SELECT TIMESTAMP_NTZ'2024-01-31 12:00:00' AS t")
    assert coerce_timestamps(zoneless, ["t"]).select(F.unix_seconds("t")).first()[0] == noon


def test_only_the_needed_table_is_opened(spark, scratch):
    users(spark, [(1, 2, 1, True, False, NOON)]).write.parquet(f"{scratch}/users.parquet")
    assert queries.user_counts(spark, scratch).count() == 1


def test_later_write_wins_whatever_the_clock_says(spark, scratch, monkeypatch):
    store = VersionedStore(spark, scratch)
    store.write("t", spark.range(5))
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    store.write("t", spark.range(3))
    assert store.read("t").count() == 3


def test_missing_source_gives_one_error_row(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/in")
    for name in ("schools", "users", "study_sessions"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/in/{name}.parquet")
    folders = nightly.Folders.under(scratch)
    audit = {r.table: r for r in nightly.lake_extract(spark, read_sources(spark, f"{scratch}/in"), folders.lake).collect()}
    assert {t: r.status for t, r in audit.items()} == {"school_master": "ok", "user_counts": "ok", "login_rollup": "error", "study_rollup": "ok"}
    assert audit["login_rollup"].rows == 0 and "logins" in audit["login_rollup"].error
    stages = [r.status for r in nightly.daily_run(spark, read_sources(spark, f"{scratch}/in"), folders).orderBy("position").collect()]
    assert stages == ["failed", "skipped", "skipped"]


def _few(spark) -> Sources:
    return Sources(schools(spark, [{"id": 1}]), users(spark, [(1, 1, 1, True, False, NOON)]), logins(spark, [(1, NOON)]), sessions(spark, [(1, 60, NOON)]))


def test_stopped_run_keeps_its_history(spark, scratch):
    with pytest.raises(nightly.RunStopped):
        nightly.lake_extract(spark, _few(spark), scratch, "first", stop_at="extract:login_rollup")
    assert nightly.read_run_history(spark, scratch).count() == 3
    nightly.lake_extract(spark, _few(spark), scratch, "second")
    assert nightly.read_run_history(spark, scratch).count() == 7


def test_long_error_text_is_kept_whole(spark, scratch):
    def fail():
        raise ValueError("x" * 5000)

    builders = nightly.lake_builders(_few(spark)) | {"user_counts": fail}
    nightly.lake_extract(spark, _few(spark), scratch, "r", builders)
    assert nightly.read_run_history(spark, scratch).where("status = 'error'").first().error == "ValueError: " + "x" * 5000


def test_clocks_within_a_second_have_their_own_message():
    one, other = Settings(as_of=NOON), Settings(as_of=NOON + timedelta(microseconds=1))
    assert nightly.outbox_name(one) != nightly.outbox_name(other)
