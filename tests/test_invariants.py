"""Property tests on generated dirty tables: the mart equals its reference SQL and keeps its invariants.

All rows are generated for the tests (random names, flags and instants
around the clock).
"""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same, duck
from renewal_radar.operators import alerts as A
from renewal_radar.operators import cleaning, digest
from renewal_radar.operators import mart as M
from renewal_radar.operators import reference_sql as R
from tables import hours, logins, schools, sessions, users, write_sources

NAMES = ["SD Negeri 1", "Akun Testing", "SMK Industrial", "uji coba", "TESTİNG", None, "", "SMA Contesting", "Trial"]
offsets = st.one_of(st.none(), st.integers(-24 * 900, 24 * 200), st.sampled_from([0, -1, 1, 23, 24, 743, 744, 2183, 2184]))

school_rows = st.lists(
    st.fixed_dictionaries(
        {
            "degree_id": st.one_of(st.none(), st.integers(0, 9)),
            "name": st.sampled_from(NAMES),
            "has_package": st.one_of(st.none(), st.booleans()),
            "school_type": st.sampled_from(["B2B", "B2G", "b2b", "B2G ", None]),
            "active_h": offsets,
            "expired_h": offsets,
            "npsn": st.sampled_from([None, "", "10000001", "10000002", " 10000001"]),
            "is_delete": st.one_of(st.none(), st.booleans()),
        }
    ),
    min_size=1,
    max_size=25,
)
user_rows = st.lists(
    st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(-1, 27)), st.one_of(st.none(), st.integers(0, 9)), st.one_of(st.none(), st.booleans()), st.one_of(st.none(), st.booleans())),
    max_size=40,
)
activity = st.lists(st.tuples(st.integers(0, 32), offsets, st.one_of(st.none(), st.integers(-100, 20000))), max_size=60)


def _build(spark, school_list, user_list, acts):
    s = schools(
        spark,
        [
            {
                "id": i + 1,
                "degree_id": r["degree_id"],
                "name": r["name"],
                "has_package": r["has_package"],
                "school_type": r["school_type"],
                "active_date": hours(r["active_h"]),
                "expired_date": hours(r["expired_h"]),
                "npsn": r["npsn"],
                "is_delete": r["is_delete"],
            }
            for i, r in enumerate(school_list)
        ],
    )
    seen, urows = set(), []
    for uid, sid, utype, active, dummy in user_list:
        if uid not in seen:
            seen.add(uid)
            urows.append((uid, sid, utype, active, dummy, None))
    u = users(spark, urows)
    lg = logins(spark, [(uid, hours(h)) for uid, h, _ in acts])
    ss = sessions(spark, [(uid, d, hours(h)) for uid, h, d in acts])
    return s, u, lg, ss


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(school_rows, user_rows, activity)
def test_mart_matches_reference_on_generated_tables(spark, tmp_path_factory, school_list, user_list, acts):
    s, u, lg, ss = _build(spark, school_list, user_list, acts)
    folder = write_sources(spark, str(tmp_path_factory.mktemp(f"gen{uuid.uuid4().hex[:6]}")), s, u, lg, ss)
    s, u, lg, ss = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("schools", "users", "logins", "study_sessions"))
    mart = M.school_mart(s, u, lg, ss)
    con = duck(folder)
    assert_same(mart, con.execute(R.SCHOOL_MART).df())
    assert_same(A.alerts(mart), con.execute(R.ALERTS).df())
    assert_same(cleaning.school_quarantine(s), con.execute(R.SCHOOL_QUARANTINE).df())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(school_rows, user_rows, activity)
def test_invariants_and_repartitioning(spark, school_list, user_list, acts):
    s, u, lg, ss = _build(spark, school_list, user_list, acts)
    mart = M.school_mart(s, u, lg, ss)
    rows = mart.collect()
    ids = [r.school_id for r in rows]
    assert len(ids) == len(set(ids))
    assert len(rows) + cleaning.school_quarantine(s).count() == s.count()
    for col in ("contract_status", "engagement_tier", "churn_risk", "school_size"):
        assert sum(r.n for r in mart.groupBy(col).agg(F.count(F.lit(1)).alias("n")).collect()) == len(rows)
    horizon = [r.schools for r in digest.renewal_horizon_counts(mart).orderBy("horizon_days").collect()]
    assert horizon == sorted(horizon)
    alerts = A.alerts(mart)
    ranks = {r.rule_rank: r.n for r in alerts.groupBy("rule_rank").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert ranks.get(1, 0) == horizon[0]
    assert ranks.get(1, 0) + ranks.get(2, 0) == horizon[2]
    per_school = alerts.groupBy("school_id").count().collect()
    assert all(r["count"] <= 2 for r in per_school)
    shuffled = M.school_mart(s.repartition(3), u.repartition(5), lg.repartition(7), ss.repartition(2))
    assert mart.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(mart).count() == 0
