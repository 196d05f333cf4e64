"""Cleaning, scoring and alert rules on hand-made rows, including the boundary cases."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from renewal_radar import schemas
from renewal_radar.functions.expressions import floor_days, round_half_even, ts_literal
from renewal_radar.operators import alerts as A
from renewal_radar.operators import cleaning, mart, rollups
from tables import AS_OF, hours, logins, schools, sessions, users


def _one(df, col):
    return [r[col] for r in df.collect()]


def test_floor_days_rounds_down(spark):
    df = spark.createDataFrame([(hours(-1),), (hours(13),), (hours(743),), (hours(744),), (hours(0),)], "t timestamp")
    got = _one(df.select(floor_days(F.col("t"), ts_literal(AS_OF)).alias("d")), "d")
    assert got == [-1, 0, 30, 31, 0]


def test_round_half_even(spark):
    df = spark.createDataFrame([(6.25,), (6.35,), (0.05,), (100 / 16,)], "x double")
    got = _one(df.select(round_half_even(F.col("x"), 1).alias("r")), "r")
    assert got[0] == 6.2 and got[3] == 6.2


def test_test_account_keywords(spark):
    names = {
        1: "SMK Industrial 2",  # keyword inside a word
        2: " Akun TESTING 1 ",
        3: "uji  coba",  # double space: no match
        4: "uji\u00a0coba",  # no-break space: no match
        10: "Sekolah Uji Coba",
        5: "TESTİNG",  # dotted capital I: no match
        6: "SMA Contesting",
        7: None,  # NULL name is kept
        8: "Percobaan Sekolah",
        9: "SD Negeri 1",
    }
    df = schools(spark, [{"id": k, "name": v} for k, v in names.items()])
    kept = sorted(_one(cleaning.drop_test_accounts(df), "id"))
    assert kept == [3, 4, 5, 7, 9]


def test_zero_day_contracts_and_first_rule_wins(spark):
    start = hours(-1000)
    rows = [
        {"id": 1, "active_date": start, "expired_date": start},  # 0 h
        {"id": 2, "active_date": start, "expired_date": start + (hours(23) - hours(0))},  # 23 h
        {"id": 3, "active_date": start, "expired_date": start + (hours(24) - hours(0))},  # 24 h, kept
        {"id": 4, "name": "Trial School", "active_date": start, "expired_date": hours(-2000)},  # reversed too
        {"id": 5, "active_date": None, "expired_date": hours(-2000)},  # NULL date stays
        {"id": 6, "is_delete": None},
        {"id": 7, "is_delete": True},
        {"id": 8, "active_date": start, "expired_date": hours(-2000)},
    ]
    df = schools(spark, rows)
    reasons = {r["id"]: r["reason"] for r in cleaning.school_quarantine(df).collect()}
    assert reasons == {
        1: "durasi_zero",
        2: "durasi_zero",
        4: "nama_dummy",
        6: "soft_deleted",
        7: "soft_deleted",
        8: "kontrak_terbalik",
    }
    assert sorted(_one(cleaning.clean_schools(df), "id")) == [3, 5]


def test_unreadable_date_text_becomes_null(spark):
    df = spark.createDataFrame(
        [(1, "not a date"), (2, "2024-01-02T03:04:05+07:00"), (3, "2024-01-02"), (4, ""), (5, None)],
        "id long, active_date string",
    )
    got = {r["id"]: r["active_date"] for r in cleaning.coerce_timestamps(df, ["active_date"]).collect()}
    assert got[1] is None and got[4] is None and got[5] is None
    assert got[2].isoformat() == "2024-01-01T20:04:05"
    assert got[3].isoformat() == "2024-01-02T00:00:00"


def test_npsn_flag_counts_survivors_only(spark):
    rows = [
        {"id": 1, "npsn": "11111111"},
        {"id": 2, "npsn": "11111111", "is_delete": True},
        {"id": 3, "npsn": "22222222"},
        {"id": 4, "npsn": "22222222"},
        {"id": 5, "npsn": ""},
        {"id": 6, "npsn": ""},
        {"id": 7, "npsn": None},
        {"id": 8, "npsn": None},
        {"id": 9, "npsn": " 22222222"},
    ]
    flags = {r["id"]: r["npsn_duplicate_flag"] for r in cleaning.clean_schools(schools(spark, rows)).collect()}
    assert flags == {1: False, 3: True, 4: True, 5: True, 6: True, 7: False, 8: False, 9: False}


def test_clean_user_counts_planted_rows(spark):
    counts = spark.createDataFrame(
        [(1, 1, 0, 0, 0, None), (1, 2, 5, 5, 9, None), (2, 1, 4, 1, 3, None)], schemas.USER_COUNTS
    )
    got = {(r["school_id"], r["user_type_id"]): (r["dummy_count"], r["real_users"]) for r in cleaning.clean_user_counts(counts).collect()}
    assert got == {(1, 2): (5, 0), (2, 1): (3, 0)}


def test_user_summary_share_and_roles(spark):
    rows = [(i, 10, 1, True, i == 0, None) for i in range(16)] + [(100, 11, 4, True, False, None), (101, 11, 9, True, False, None)]
    summary = mart.user_summary(cleaning.clean_user_counts(rollups.user_counts(users(spark, rows))))
    got = {r["school_id"]: r.asDict() for r in summary.collect()}
    assert got[10]["dummy_pct"] == 6.2
    assert got[10]["total_real_users"] == 15 and got[10]["real_siswa"] == 15 and got[10]["total_guru"] == 0
    assert got[11]["total_guru"] == 1 and got[11]["total_siswa"] == 0 and got[11]["total_users"] == 2


def test_future_login_drops_whole_rollup(spark):
    rollup = spark.createDataFrame(
        [(1, 3, hours(0), hours(-50)), (2, 3, hours(1), hours(-50)), (3, 1, None, None)], schemas.LOGIN_ROLLUP
    )
    assert sorted(_one(cleaning.drop_future_activity(rollup), "school_id")) == [1, 3]


def test_login_and_study_rollups(spark):
    u = users(spark, [(1, 5, 1, True, False, None), (2, 5, 1, True, None, None), (3, 6, 1, True, False, None), (4, 0, 1, True, False, None)])
    lg = logins(spark, [(1, hours(-5)), (1, hours(-5)), (1, None), (3, None), (2, hours(-1)), (4, hours(-1)), (9, hours(-1))])
    lr = {r["school_id"]: r.asDict() for r in rollups.login_rollup(lg, u).collect()}
    assert set(lr) == {5, 6}
    assert lr[5]["users_tracked"] == 1 and lr[5]["school_last_active"] == hours(-5).replace(tzinfo=None)
    assert lr[6]["users_tracked"] == 1 and lr[6]["school_last_active"] is None
    ss = sessions(spark, [(1, 60, hours(-3)), (1, 60, hours(-3)), (1, None, hours(-2)), (3, None, None), (1, -30, None)])
    sr = {r["school_id"]: r.asDict() for r in rollups.study_rollup(ss, u).collect()}
    assert sr[5]["total_duration_seconds"] == 90 and sr[5]["avg_duration_seconds"] == 30.0
    assert sr[5]["users_with_study"] == 1 and sr[5]["last_study_date"] == hours(-2).replace(tzinfo=None)
    assert sr[6]["total_duration_seconds"] is None and sr[6]["avg_duration_seconds"] is None


# Boundary cases of the classifiers: (expires h, package, logins, last seen h ago, study seconds) ->
# (status, days, tier, churn, size, alert types)
BOUNDARY = [
    ((0, True, None, None, None), ("aktif", 0, "Ghost", "High", "No Students", ["RENEWAL_URGENT", "GHOST_SCHOOL"])),
    ((-1, True, 9, 1, 1), ("expired", -1, "High", "Critical", "Micro (<10)", ["CHURN_CRITICAL"])),
    ((-1, False, None, None, None), ("expired", -1, "Ghost", "Low", "No Students", [])),
    ((None, True, 1, 1, None), ("expired", None, "Medium", "Critical", "Micro (<10)", ["CHURN_CRITICAL"])),
    ((743, True, 10, 2184, None), ("aktif", 30, "Low", "High", "Small (10-99)", ["RENEWAL_URGENT"])),
    ((743, True, 99, 2183, None), ("aktif", 30, "Medium", "Medium", "Small (10-99)", ["RENEWAL_URGENT"])),
    ((744, True, 100, 2184, None), ("aktif", 31, "Low", "Medium", "Medium (100-499)", ["RENEWAL_WARNING"])),
    ((2183, True, 499, 1, 3600), ("aktif", 90, "High", "Medium", "Medium (100-499)", ["RENEWAL_WARNING"])),
    ((2184, True, 500, None, None), ("aktif", 91, "Low", "Low", "Large (500+)", [])),
    ((2184, True, None, None, None), ("aktif", 91, "Ghost", "Medium", "No Students", ["GHOST_SCHOOL"])),
    ((2184, False, None, None, 60), ("aktif", 91, "High", "Low", "No Students", [])),
    ((-1, None, None, None, None), ("expired", -1, "Ghost", "Low", "No Students", [])),
]


def _joined_row(i, expires, package, login_users, seen, study):
    row = {c: None for c in schemas.MART_JOIN_COLUMNS}
    row.update(
        school_id=i,
        school_name=f"SD Batas {i}",
        has_package=package,
        school_type="B2B",
        active_date=hours(-24 * 500),
        expired_date=hours(expires),
        is_delete=False,
        npsn_duplicate_flag=False,
        users_tracked=login_users,
        school_last_active=hours(-seen) if seen is not None else None,
        total_duration_seconds=study,
        study_hours=None if study is None else round(study / 3600, 4),
    )
    return tuple(row[c] for c in schemas.MART_JOIN_COLUMNS)


def test_classifier_boundaries(spark):
    schema = StructType(schemas.MART.fields[:32])
    df = spark.createDataFrame([_joined_row(i, *inp) for i, (inp, _) in enumerate(BOUNDARY, start=1)], schema)
    scored = {r["school_id"]: r for r in mart.score(df).collect()}
    fired = {}
    for r in A.alerts(mart.score(df)).collect():
        fired.setdefault(r["school_id"], []).append(r["alert_type"])
    for i, (_, (status, days, tier, churn, size, alert_types)) in enumerate(BOUNDARY, start=1):
        r = scored[i]
        assert (r["contract_status"], r["days_to_expire"], r["engagement_tier"], r["churn_risk"], r["school_size"]) == (
            status,
            days,
            tier,
            churn,
            size,
        ), i
        assert sorted(fired.get(i, [])) == sorted(alert_types), i
        assert r["renewal_risk_flag"] == (status == "aktif" and days is not None and days <= 90)
        assert r["mart_updated_at"] == "2024-01-31T12:00:00+00:00"


def test_alert_rows_carry_message_and_sort_columns(spark):
    df = spark.createDataFrame([_joined_row(1, 7 * 24 + 1, True, 3, 1, None)], StructType(schemas.MART.fields[:32]))
    rows = A.alerts(mart.score(df)).collect()
    assert [r["alert_message"] for r in rows] == ["Kontrak habis dalam 7 hari"]
    assert rows[0]["rule_rank"] == 1 and rows[0]["generated_at"] == "2024-01-31T12:00:00+00:00"


def test_split_hot_join_keeps_every_row(spark):
    from renewal_radar.functions.skew import hot_keys, key_counts, split_hot_join

    # key 1 holds most rows (hot); NULL keys and keys missing on the other side are kept by a left join
    many = spark.createDataFrame([(1, i) for i in range(500)] + [(2, 0), (3, 0), (None, 0), (None, 1)], "k long, v long")
    one = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k long, name string")
    for how in ("inner", "left"):
        got = split_hot_join(many, one, "k", how, slice_share=0.1)
        expected = many.join(one, "k", how)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # only key 1 is cut into slices
    assert [tuple(r) for r in hot_keys(key_counts(many, "k"), "k", 0.1).collect()] == [(1, 10)]


def test_escape_matches_character_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from renewal_radar.functions.text import MARKDOWN_SPECIALS, escape_markdown

    alphabet = st.sampled_from(list(MARKDOWN_SPECIALS) + list("ab \\é😀\n\t$%'\""))

    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(alphabet, max_size=30)), min_size=1, max_size=40))
    def check(texts):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        got = {r.i: r.e for r in df.select("i", escape_markdown(F.col("t")).alias("e")).collect()}
        for i, t in enumerate(texts):
            assert got[i] == "".join("\\" + c if c in MARKDOWN_SPECIALS else c for c in (t or ""))

    check()


def test_floor_days_matches_integer_floor(spark):
    from datetime import timedelta

    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.integers(-(10**15), 10**15), min_size=1, max_size=50))
    def check(offsets):
        rows = [(i, AS_OF + timedelta(microseconds=o)) for i, o in enumerate(offsets)]
        df = spark.createDataFrame(rows, "i int, t timestamp")
        got = {r.i: r.d for r in df.select("i", floor_days(F.col("t"), ts_literal(AS_OF)).alias("d")).collect()}
        for i, o in enumerate(offsets):
            assert got[i] == o // 86_400_000_000

    check()
