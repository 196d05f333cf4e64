"""Monthly reach from stored summaries, by hand and against exact counts."""

from __future__ import annotations

from datetime import datetime, timezone

from helpers import duck
from renewal_radar import queries as Q
from renewal_radar.operators import reach
from tables import hours, logins, schools, users


def _utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_batches_in_any_order_add_up_by_hand(spark, scratch):
    school = schools(spark, [{"id": 1}, {"id": 2, "is_delete": True}, {"id": 3}])
    user = users(spark, [(1, 1, 1, True, False, None), (2, 1, 1, True, False, None), (3, 1, 1, True, True, None), (4, 2, 1, True, False, None), (5, 3, 1, True, False, None)])
    late = logins(spark, [(1, _utc(2024, 1, 2)), (2, _utc(2024, 1, 3)), (1, hours(1)), (5, None)])
    early = logins(spark, [(1, _utc(2022, 12, 31, 23)), (1, _utc(2022, 12, 1)), (1, _utc(2023, 11, 5)), (3, _utc(2022, 11, 5)), (4, _utc(2023, 1, 1))])
    for batch, rows in (("late", late), ("early", early), ("late", late)):  # the last one runs again
        reach.add_batch(spark, scratch, batch, rows, user)
    rows = {r.month: (r.users_month, r.users_12_months) for r in reach.monthly_reach(reach.stored_summaries(spark, scratch), school).collect()}
    months = ["2022-12", *(f"2023-{m:02d}" for m in range(1, 13)), "2024-01"]
    assert sorted(rows) == months
    assert rows["2022-12"] == (1, 1) and rows["2023-10"] == (0, 1) and rows["2023-11"] == (1, 1) and rows["2023-12"] == (0, 1) and rows["2024-01"] == (2, 2)
    assert reach.monthly_reach(reach.stored_summaries(spark, f"{scratch}/none"), school).count() == 0


EXACT = """
WITH seen AS (
  SELECT DISTINCT u.school_id, l.user_id, year(l.last_active) * 12 + month(l.last_active) - 1 AS m
  FROM logins l JOIN users u ON u.id = l.user_id
  WHERE u.school_id > 0 AND u.dummy = false AND l.last_active <= TIMESTAMPTZ '2024-01-31 12:00:00+00'),
months AS (SELECT school_id, unnest(range(min(m), 2024 * 12 + 1)) AS m FROM seen GROUP BY school_id)
SELECT a.school_id, printf('%04d-%02d', a.m // 12, a.m % 12 + 1) AS month,
  count(DISTINCT s.user_id) FILTER (WHERE s.m = a.m) AS users_month, count(DISTINCT s.user_id) AS users_12_months
FROM months a LEFT JOIN seen s ON s.school_id = a.school_id AND s.m BETWEEN a.m - 11 AND a.m GROUP BY a.school_id, a.m
"""


def test_estimates_stay_close_to_exact_counts(spark, sf001):
    clean = {r.id for r in Q.clean_schools(spark, sf001).select("id").collect()}
    exact = {(s, m): counts for s, m, *counts in duck(sf001).execute(EXACT).fetchall() if s in clean}
    found = {(r.school_id, r.month): (r.users_month, r.users_12_months) for r in Q.monthly_reach(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(found[key], counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0), key
