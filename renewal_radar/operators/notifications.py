"""Chat-ready texts: escaped alert fields, one block per alert, and the daily message.

All of it is column expressions over the alerts table or the one-row
digest, so an outbox of any size is produced by the executors; no alert
rows are looped over on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import ts_literal, thousands
from renewal_radar.functions.text import escape_markdown
from renewal_radar.settings import DEFAULT_SETTINGS, Settings

NO_DAYS = "—"


def escape_alert_text(alerts_df: DataFrame) -> DataFrame:
    """Escaped name, degree, school type and message of each alert (NULL becomes '')."""
    return alerts_df.select(
        "school_id",
        "alert_type",
        escape_markdown(F.col("school_name")).alias("name_md"),
        escape_markdown(F.col("degree")).alias("degree_md"),
        escape_markdown(F.col("school_type")).alias("type_md"),
        escape_markdown(F.col("alert_message")).alias("message_md"),
    )


def alert_block(
    name: Column, degree: Column, school_type: Column, message: Column, days: Column, users: Column, tier: Column
) -> Column:
    """Three lines for one alert: name with degree and type; days, users and tier; the message."""
    user_count = F.coalesce(users.cast("long"), F.lit(0))
    icon = F.when(user_count > 0, F.lit("👥")).otherwise(F.lit("👻"))
    return F.concat(
        F.lit("*"),
        escape_markdown(name),
        F.lit("* \\("),
        escape_markdown(degree),
        F.lit(", "),
        escape_markdown(school_type),
        F.lit("\\)\n   ⏰ "),
        F.coalesce(days.cast("long").cast("string"), F.lit(NO_DAYS)),
        F.lit(" days left \\- "),
        icon,
        F.lit(" "),
        user_count.cast("string"),
        F.lit(" users \\- "),
        F.coalesce(tier, F.lit("")),
        F.lit("\n   → "),
        escape_markdown(message),
    )


def alert_notifications(alerts_df: DataFrame) -> DataFrame:
    """One three-line text block per alert, for the outbox."""
    block = alert_block(
        F.col("school_name"),
        F.col("degree"),
        F.col("school_type"),
        F.col("alert_message"),
        F.col("days_to_expire"),
        F.col("total_real_users"),
        F.col("engagement_tier"),
    )
    return alerts_df.select("school_id", "alert_type", block.alias("text"))


def digest_message(digest: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The daily report text from the one-row digest: date, counts, then numbered alert blocks."""
    s, a, r = "summary", "alerts_count", "renewal_pipeline"

    def bold(value: Column) -> Column:
        return F.concat(F.lit("*"), value, F.lit("*"))

    def count(group: str, field: str) -> Column:
        return thousands(F.col(f"{group}.{field}"))

    def plain(group: str, field: str) -> Column:
        return F.col(f"{group}.{field}").cast("long").cast("string")

    h30, h60, h90 = (f"expire_{h}_days" for h in settings.renewal_horizons)
    date_text = F.date_format(ts_literal(settings.as_of_utc), "EEEE, dd MMMM yyyy")
    lines = [
        F.lit(f"📊 *{settings.report_title}*"),
        F.concat(F.lit("📅 "), date_text),
        F.lit(""),
        F.lit("*📈 Summary*"),
        F.concat(F.lit("• Total Schools: "), bold(count(s, "total_schools"))),
        F.concat(F.lit("• Active: "), bold(count(s, "aktif")), F.lit(" \\- Expired: "), bold(count(s, "expired"))),
        F.concat(F.lit("• Ghost Schools: "), bold(count(s, "ghost_schools"))),
        F.concat(F.lit("• Users Ever Login: "), bold(count(s, "users_ever_login"))),
        F.lit(""),
        F.lit("*🚨 Alerts*"),
        F.concat(F.lit("• CRITICAL: "), bold(count(a, "CRITICAL"))),
        F.concat(F.lit("• HIGH: "), bold(count(a, "HIGH"))),
        F.concat(F.lit("• MEDIUM: "), bold(count(a, "MEDIUM"))),
        F.lit(""),
        F.lit("*🔄 Renewal Pipeline*"),
        F.concat(F.lit("• Expire ≤30 days: "), bold(plain(r, h30)), F.lit(" \\[URGENT\\]")),
        F.concat(F.lit("• Expire ≤60 days: "), bold(plain(r, h60))),
        F.concat(F.lit("• Expire ≤90 days: "), bold(plain(r, h90))),
        F.lit(""),
        F.lit("*🔥 Top Priority*"),
    ]
    first = F.slice(F.col("top_alerts"), 1, settings.message_top_alerts)
    blocks = F.transform(
        first,
        lambda x, i: F.concat(
            F.lit("\n"),
            (i + 1).cast("string"),
            F.lit("\\. "),
            alert_block(
                x["school_name"],
                x["degree"],
                x["school_type"],
                x["alert_message"],
                x["days_to_expire"],
                x["total_real_users"],
                x["engagement_tier"],
            ),
        ),
    )
    text = F.concat(F.concat_ws("\n", *lines), F.lit("\n"), F.array_join(blocks, ""), F.lit("\n"))
    return digest.select(text.alias("text"))
