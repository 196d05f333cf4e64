"""Activity stored by account, and releases that readers see as a whole. All rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from renewal_radar.operators import accounts
from renewal_radar.plans.nightly import RunStopped
from renewal_radar.plans.releases import Releases, release_rows, sources_at
from renewal_radar.settings import DEFAULT_SETTINGS
from renewal_radar.sources import publish
from renewal_radar.sources.store import MissingTableError
from renewal_radar.sources.tables import Sources
from tables import AS_OF, hours, logins, schools, sessions, users

DAY = 24


def test_account_usage_by_hand(spark, scratch):
    school = schools(spark, [{"id": 1}, {"id": 2, "is_delete": True}])
    user = users(
        spark,
        [(1, 1, 1, True, False, None), (2, 1, 1, False, False, None), (3, 1, 5, True, False, None), (4, 1, None, True, False, None),
         (5, 1, 1, True, True, None), (6, 1, 1, True, None, None), (7, 2, 1, True, False, None), (8, 1, 1, True, False, None)],
    )
    login = logins(spark, [(1, hours(-91 * DAY)), (1, hours(5)), (2, hours(-91 * DAY + 0.01)), (2, hours(-1)), (2, hours(-1)), (4, None), (5, hours(-1)), (9, hours(-1))])
    study = sessions(spark, [(3, 60, hours(0)), (8, 0, hours(-1)), (8, None, hours(-1)), (4, 5, None)])
    stored = accounts.store_by_account(spark, scratch, "by_hand", user, login, study, buckets=4)
    rows = {(r.school_id, r.role): tuple(r)[2:] for r in accounts.account_usage(spark, stored, school).collect()}
    # accounts, logged in, studied, recently used, never used
    assert rows == {(1, "siswa"): (3, 2, 0, 1, 1), (1, "guru"): (1, 0, 1, 1, 0), (1, "lainnya"): (1, 1, 1, 0, 0)}


def test_joins_by_account_need_no_shuffle(spark, scratch):
    user = users(spark, [(n, 1, 1, True, False, None) for n in range(20)])
    login, study = logins(spark, [(n, hours(-n)) for n in range(20)]), sessions(spark, [(n, 60, hours(-n)) for n in range(20)])
    stored = accounts.store_by_account(spark, scratch, "no_shuffle", user, login, study, buckets=4)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(stored.accounts).join(spark.table(stored.login_days), "user_id").join(spark.table(stored.study_days), "user_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 20
        usage = accounts.account_usage(spark, stored, schools(spark, [{"id": 1}]))
        assert "hashpartitioning(user_id" not in usage._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert len([f for f in os.listdir(f"{scratch}/login_days") if f.endswith(".parquet")]) <= 4


@pytest.fixture()
def sources(spark):
    return Sources(
        schools(spark, [{"id": 1}, {"id": 2, "expired_date": hours(10 * DAY)}]),
        users(spark, [(1, 1, 1, True, False, None), (2, 2, 1, True, False, None)]),
        logins(spark, [(1, hours(-1)), (2, hours(-30))]),
        sessions(spark, [(1, 60, hours(-30))]),
    )


def _publish(releases, sources, days, **options):
    clock = AS_OF - timedelta(days=days)
    releases.publish(sources_at(sources, clock, AS_OF), DEFAULT_SETTINGS.with_as_of(clock), **options)


def test_a_failed_night_leaves_the_release_before(spark, scratch, sources):
    releases = Releases(spark, scratch, keep=2)
    with pytest.raises(MissingTableError):
        releases.read()
    _publish(releases, sources, 1)
    before = releases.listed()
    for point in ("extract:user_counts", "publish:mart", "publish:alerts"):
        with pytest.raises(RunStopped):
            _publish(releases, sources, 0, stop_at=point)
        assert releases.listed() == before and releases.unlisted() == []
    (row,) = publish.read_digest(releases.read()).select("summary.total_schools").collect()
    assert row.total_schools == 2


def test_latest_releases_stay_readable_by_clock(spark, scratch, sources):
    releases = Releases(spark, scratch, keep=2)
    for days in (2, 1, 0, 1):  # the night before is published again
        _publish(releases, sources, days)
    assert list(releases.listed()) == [AS_OF, AS_OF - timedelta(days=1)]
    assert len(os.listdir(f"{scratch}/nights")) == 2
    with pytest.raises(MissingTableError):
        releases.read(AS_OF - timedelta(days=2))
    seen = {days: releases.read(AS_OF - timedelta(days=days)).read(publish.MART_PARQUET).where("school_id = 1").first() for days in (0, 1)}
    assert seen[0].users_tracked == 1 and seen[1].users_tracked is None
    rows = release_rows(releases).collect()
    assert len(rows) == 8 and {r.clock.timestamp() for r in rows if r.is_current} == {AS_OF.timestamp()}
    # A later job doesn't delete what this one made.
    later = Releases(spark, scratch, keep=1)
    _publish(later, sources, 0)
    assert list(later.listed()) == [AS_OF] and len(later.unlisted()) == 2
