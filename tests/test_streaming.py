"""Streaming rollups: files arrive in batches, with repeats and late rows, and the stream restarts."""

from __future__ import annotations

import os

from renewal_radar.operators import rollups
from renewal_radar.sources.store import VersionedStore
from renewal_radar.streaming import rollups as S
from tables import hours, logins, sessions, users


def _users(spark):
    return users(
        spark,
        [(1, 10, 1, True, False, None), (2, 10, 1, True, False, None), (3, 20, 4, True, False, None), (4, 20, 1, True, True, None), (5, 0, 1, True, False, None)],
    )


def test_login_stream_equals_batch_after_restart(spark, scratch):
    u = _users(spark)
    waves = [
        [(1, hours(-1)), (1, hours(-1)), (3, None), (9, hours(-2))],
        [(2, hours(-100)), (1, hours(-1)), (4, hours(-3))],  # late row and a repeat from the first wave
        [(5, hours(-4)), (3, hours(-500)), (2, None)],
    ]
    incoming, state, ckpt = f"{scratch}/in", f"{scratch}/state", f"{scratch}/ckpt"
    every = []
    for i, rows in enumerate(waves):
        logins(spark, rows).coalesce(1).write.parquet(f"{incoming}/wave={i}")
        every.extend(rows)
        query = S.start_rollup_stream(spark, S.LOGINS, f"{incoming}/*", u, state, ckpt, max_files_per_trigger=1)
        query.awaitTermination()
    streamed = S.current_rollup(spark, S.LOGINS, state)
    batch = rollups.login_rollup(logins(spark, every), u)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert {r.school_id: r.users_tracked for r in streamed.collect()} == {10: 2, 20: 1}


def test_study_stream_counts_repeats_each_time(spark, scratch):
    u = _users(spark)
    waves = [[(1, 60, hours(-1)), (1, 60, hours(-1))], [(1, 60, hours(-1)), (2, None, None), (3, -30, hours(-9))]]
    incoming, state, ckpt = f"{scratch}/in", f"{scratch}/state", f"{scratch}/ckpt"
    every = []
    for i, rows in enumerate(waves):
        sessions(spark, rows).coalesce(1).write.parquet(f"{incoming}/wave={i}")
        every.extend(rows)
        S.start_rollup_stream(spark, S.STUDY, f"{incoming}/*", u, state, ckpt).awaitTermination()
    streamed = {r.school_id: r for r in S.current_rollup(spark, S.STUDY, state).collect()}
    assert streamed[10].total_duration_seconds == 180 and streamed[10].users_with_study == 2
    assert streamed[10].avg_duration_seconds == 60.0
    batch = rollups.study_rollup(sessions(spark, every), u)
    assert {r.school_id: tuple(r) for r in batch.collect()} == {k: tuple(v) for k, v in streamed.items()}


def test_compaction_keeps_the_rollup(spark, scratch):
    u = _users(spark)
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    waves = [[(1, hours(-1)), (3, None)], [(2, hours(-7))], [(1, hours(2)), (4, hours(-3))]]
    every = []
    for i, rows in enumerate(waves):
        logins(spark, rows).coalesce(1).write.parquet(f"{incoming}/wave={i}")
        every.extend(rows)
        S.start_rollup_stream(spark, S.LOGINS, f"{incoming}/*", u, out, ckpt).awaitTermination()
        if i == 1:
            assert S.compact_rollup(spark, S.LOGINS, out) == 1
    batch = rollups.login_rollup(logins(spark, every), u)
    streamed = S.current_rollup(spark, S.LOGINS, out)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert S.compact_rollup(spark, S.LOGINS, out) == 2
    streamed = S.current_rollup(spark, S.LOGINS, out)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_batch_that_ran_twice_counts_once(spark, scratch):
    """A stop after a batch was stored, but before the stream noted it, makes the batch run again."""
    u = _users(spark)
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    waves = [[(1, 60, hours(-1))], [(1, 30, hours(-2)), (2, 10, hours(-3)), (2, 10, hours(-3))]]
    for i, rows in enumerate(waves):
        sessions(spark, rows).coalesce(1).write.parquet(f"{incoming}/wave={i}")
        S.start_rollup_stream(spark, S.STUDY, f"{incoming}/*", u, out, ckpt).awaitTermination()
    for note in (f"{ckpt}/commits/1", f"{ckpt}/commits/.1.crc"):
        os.remove(note)
    S.start_rollup_stream(spark, S.STUDY, f"{incoming}/*", u, out, ckpt).awaitTermination()
    assert len(VersionedStore(spark, out).versions("batch-000000000001")) == 2
    (row,) = S.current_rollup(spark, S.STUDY, out).collect()
    assert (row.school_id, row.users_with_study, row.total_duration_seconds, row.avg_duration_seconds) == (10, 2, 110, 27.5)


def test_accounts_are_summed_up_before_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 1, 3, None, None)], "user_id bigint, rows_now bigint, rows_ever bigint, latest timestamp, earliest timestamp")
    plan = S.school_changes(rows, _users(spark), S.LOGINS)._jdf.queryExecution().executedPlan().toString()
    shuffled = [part.splitlines()[1] for part in plan.split("Exchange hashpartitioning(user_id")[1:]]
    activity = [line for line in shuffled if "rows_now" in line]
    assert len(activity) == 1 and "partial_sum(rows_now" in activity[0]


def test_stream_without_tracked_users_goes_on(spark, scratch):
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(2):
        logins(spark, [(1, hours(-1))]).coalesce(1).write.parquet(f"{incoming}/wave={i}")
        S.start_rollup_stream(spark, S.LOGINS, f"{incoming}/*", users(spark, []), out, ckpt).awaitTermination()
    assert S.current_rollup(spark, S.LOGINS, out).count() == 0
