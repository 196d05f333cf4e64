"""The serving job: answer every dashboard panel from the published mart and alerts.

The mart is read once, for the cube of counts that all panels of schools and users add up.
Only the longest lists (top schools, search, alerts) read the published tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar import schemas
from renewal_radar.operators import cube, digest, serving
from renewal_radar.settings import DEFAULT_SETTINGS, Settings
from renewal_radar.sources import publish
from renewal_radar.sources.store import VersionedStore

CUBE = "selection_cube"


def publish_cube(out: VersionedStore) -> DataFrame:
    """Store the cube of the published mart beside it, and read it back."""
    written = out.write(CUBE, cube.selection_cube(out.read(publish.MART_PARQUET, schemas.MART)).coalesce(1), count=False)
    return out.read(CUBE, path=written.path)


def panel_figures(
    spark: SparkSession,
    out_root: str,
    selection: serving.Selection = serving.DEFAULT_SELECTION,
    severities: tuple[str, ...] = serving.DEFAULT_SEVERITIES,
    alert_types: tuple[str, ...] | None = None,
    search_text: str = "",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The figures of every panel for one selection, alert filter and search text.

    One row for each figure: panel, item, series (empty where a panel has one key) and value. The
    selection doesn't touch the digest's counts, the renewal horizons or the alerts.
    """
    out = VersionedStore(spark, out_root)
    mart, alerts = out.read(publish.MART_PARQUET, schemas.MART), out.read(publish.ALERTS_PARQUET, schemas.ALERTS)

    def figures(panel: str, rows: DataFrame, item: str, series: str, value: str) -> DataFrame:
        texts = [F.expr(e).cast("string").alias(n) for e, n in ((item, "item"), (series, "series"))]
        return rows.select(F.lit(panel).alias("panel"), *texts, F.col(value).cast("double").alias("value"))

    def number_of(panel: str, rows: DataFrame) -> DataFrame:
        return figures(panel, rows.agg(F.count(F.lit(1)).alias("n")), "'rows'", "''", "n")

    # The cube counts what the default horizons need; other settings don't change it.
    parts = [
        cube.figures(publish_cube(out), selection, settings),
        figures("alert_severity_counts", digest.alert_severity_counts(alerts), "severity", "''", "alerts"),
        figures("top_study_hours", serving.top_study_hours(mart, selection, settings), "rank", "school_id", "study_hours"),
        number_of("dedupe_alerts", serving.dedupe_alerts(alerts, severities, alert_types)),
        number_of("school_search", serving.school_search(mart, search_text, selection)),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
