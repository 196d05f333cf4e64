"""Run settings: the clock, thresholds, keywords and labels used by every job.

All jobs take one ``Settings`` value so that a run is reproducible: the same
``as_of`` gives the same mart, alerts, digest and message.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

DEFAULT_AS_OF = datetime(2024, 1, 31, 12, 0, 0, tzinfo=timezone.utc)

# Substrings that mark a test or demo school account (matched in the
# lower-cased name, also inside words). Longer phrases such as
# "akun testing", "akun trial", "sekolah testing" and "kelas pintar dummy"
# each contain one of these, so they need no entry of their own.
TEST_ACCOUNT_KEYWORDS = ("testing", "dummy", "uji coba", "trial", "percobaan", "test school")

# Degree code -> school level label; every other code and NULL is "Lainnya".
DEGREE_LABELS = {1: "SD", 2: "SMP", 3: "SMA/SMK", 4: "Lainnya"}
DEGREE_ORDER = ("SD", "SMP", "SMA/SMK", "Lainnya")
OTHER_DEGREE = "Lainnya"

# User type codes: 1 is a student, 4 and 5 are teachers.
STUDENT_TYPES = (1,)
TEACHER_TYPES = (4, 5)

# Labels in display order.
STATUS_ACTIVE = "aktif"
STATUS_EXPIRED = "expired"
ENGAGEMENT_TIERS = ("High", "Medium", "Low", "Ghost")
CHURN_RISKS = ("Critical", "High", "Medium", "Low")
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")
SCHOOL_TYPES = ("B2B", "B2G")

# School size bands on users who ever logged in: (lower bound, label), largest first.
SIZE_BANDS = ((500, "Large (500+)"), (100, "Medium (100-499)"), (10, "Small (10-99)"), (1, "Micro (<10)"))
NO_STUDENTS = "No Students"


@dataclass(frozen=True)
class Settings:
    """Parameters of one run. Defaults reproduce the production rules."""

    as_of: datetime = DEFAULT_AS_OF
    test_keywords: tuple[str, ...] = TEST_ACCOUNT_KEYWORDS
    urgent_days: int = 30
    warning_days: int = 90
    recent_login_days: int = 90
    renewal_horizons: tuple[int, ...] = (30, 60, 90)
    digest_top_alerts: int = 10
    message_top_alerts: int = 5
    top_study_schools: int = 15
    alert_page_size: int = 100
    cohort_from_year: int = 2021
    label_chars: int = 30
    report_title: str = "SCHOOL HEALTH DAILY"

    def __post_init__(self):
        if self.as_of.tzinfo is None:
            object.__setattr__(self, "as_of", self.as_of.replace(tzinfo=timezone.utc))

    @property
    def as_of_utc(self) -> datetime:
        return self.as_of.astimezone(timezone.utc)

    @property
    def run_stamp(self) -> str:
        """The clock as ISO-8601 text with offset, e.g. 2024-01-31T12:00:00+00:00."""
        return self.as_of_utc.isoformat()

    def with_as_of(self, as_of: datetime) -> "Settings":
        return replace(self, as_of=as_of)


DEFAULT_SETTINGS = Settings()
