"""Published copies of the mart, alerts, digest and report, and reading them back for serving."""

from __future__ import annotations

from pyspark.sql import DataFrame

from renewal_radar import schemas
from renewal_radar.sources.store import CSV_OPTIONS, CSV_READ_OPTIONS, JSON_OPTIONS, VersionedStore, WriteResult

MART_PARQUET = "mart"
MART_CSV = "mart_csv"
ALERTS_PARQUET = "alerts"
ALERTS_CSV = "alerts_csv"
DIGEST_JSON = "digest_json"
REPORT_JSON = "transform_report_json"
SEARCH_CSV = "search_csv"
QUARANTINE = "school_quarantine"


def write_csv(store: VersionedStore, name: str, df: DataFrame, count: bool = True) -> WriteResult:
    """Write ``df`` as CSV with a header; an empty table gives a header-only file."""
    return store.write(name, df, fmt="csv", options=CSV_OPTIONS, count=count)


def write_json(store: VersionedStore, name: str, df: DataFrame, count: bool = False) -> WriteResult:
    """Write ``df`` as JSON Lines, keeping NULL fields."""
    return store.write(name, df.coalesce(1), fmt="json", options=JSON_OPTIONS, count=count)


def csv_header(df: DataFrame) -> str:
    return ",".join(df.columns)


def publish_mart_csv(store: VersionedStore, mart: DataFrame, count: bool = True) -> WriteResult:
    return write_csv(store, MART_CSV, mart.select(*schemas.MART_COLUMNS), count)


def publish_alerts_csv(store: VersionedStore, alerts: DataFrame, count: bool = True) -> WriteResult:
    """The alerts without their two sort columns; written even when empty."""
    return write_csv(store, ALERTS_CSV, alerts.select(*schemas.PUBLISHED_ALERT_COLUMNS), count)


def read_mart_csv(store: VersionedStore) -> DataFrame:
    return store.read(MART_CSV, schemas.MART, fmt="csv", options=CSV_READ_OPTIONS)


def read_alerts_csv(store: VersionedStore) -> DataFrame:
    return store.read(ALERTS_CSV, schemas.PUBLISHED_ALERTS, fmt="csv", options=CSV_READ_OPTIONS)


def read_digest(store: VersionedStore) -> DataFrame:
    return store.read(DIGEST_JSON, schemas.DIGEST, fmt="json", options={"mode": "FAILFAST"})
