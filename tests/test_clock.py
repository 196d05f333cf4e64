"""The run clock is a parameter: another ``as_of`` gives the mart and alerts its statement gives."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from helpers import assert_same, duck
from renewal_radar.operators import alerts as A
from renewal_radar.operators import mart as M
from renewal_radar.operators import reference_sql as R
from renewal_radar.settings import Settings
from renewal_radar.sources.tables import read_sources

CLOCKS = [datetime(2023, 6, 30, 17, 0, tzinfo=timezone.utc), datetime(2024, 2, 3, 0, 30, tzinfo=timezone.utc)]


def _at(sql: str, clock: datetime) -> str:
    literal = f"TIMESTAMPTZ '{clock.strftime('%Y-%m-%d %H:%M:%S')}+00'"
    return sql.replace(R.AS_OF, literal).replace(R.STAMP, f"'{clock.isoformat()}'")


@pytest.mark.parametrize("clock", CLOCKS, ids=lambda c: c.strftime("%Y%m%d%H%M"))
def test_mart_and_alerts_follow_the_clock(spark, odd, clock):
    s = read_sources(spark, odd)
    settings = Settings(as_of=clock)
    mart = M.school_mart(s.schools, s.users, s.logins, s.study_sessions, settings)
    con = duck(odd)
    assert_same(mart, con.execute(_at(R.SCHOOL_MART, clock)).df())
    assert_same(A.alerts(mart, settings), con.execute(_at(R.ALERTS, clock)).df())
