"""Command line: run the daily job, or one of its stages, with spark-submit or python -m.

    python -m renewal_radar.plans.cli daily --sources /data/raw --root /data/renewal \\
        --as-of 2024-01-31T12:00:00+00:00

(or ``spark-submit renewal_radar/plans/cli.py ...`` with the package on the path)

``daily`` runs extract, transform-and-publish and the message; ``extract``,
``transform`` and ``notify`` run one stage. Sources are Parquet folders
(``<sources>/<name>.parquet``) or, with ``--jdbc-url``, database tables.
The process exits with status 1 when a stage fails, so a scheduler can stop
the chain.
"""

from __future__ import annotations

import argparse
import os
import sys
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from renewal_radar import schemas
from renewal_radar.plans import nightly
from renewal_radar.settings import Settings
from renewal_radar.sources import jdbc
from renewal_radar.sources.tables import read_sources


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="renewal_radar", description="School renewal analytics jobs on Spark.")
    p.add_argument("stage", choices=["daily", "extract", "transform", "notify"])
    p.add_argument("--root", required=True, help="folder for lake/ and out/")
    p.add_argument("--sources", help="folder holding schools/users/logins/study_sessions.parquet")
    p.add_argument("--jdbc-url", help="read the sources over JDBC instead")
    p.add_argument("--jdbc-driver", help="JDBC driver class")
    p.add_argument("--jdbc-user", help="database user")
    p.add_argument("--jdbc-password-env", help="environment variable that holds the database password")
    p.add_argument("--table", action="append", default=[], metavar="NAME=TABLE", help="database table or subquery of a source")
    p.add_argument(
        "--split",
        action="append",
        default=[],
        metavar="NAME=COLUMN:LOWER:UPPER:PARTITIONS",
        help="read a source in parallel, by ranges of a numeric column",
    )
    p.add_argument("--as-of", help="the run clock, ISO-8601 (default: the current time)")
    p.add_argument("--title", help="title line of the message")
    return p


def _pairs(options: list[str]) -> dict[str, str]:
    pairs = dict(option.split("=", 1) for option in options)
    if unknown := pairs.keys() - schemas.SOURCES.keys():
        raise SystemExit(f"no source named {', '.join(sorted(unknown))}")
    return pairs


def table_splits(options: list[str]) -> dict[str, jdbc.TableSplit]:
    """``--split`` options by source name."""
    splits = {}
    for name, text in _pairs(options).items():
        column, lower, upper, partitions = text.rsplit(":", 3)
        splits[name] = jdbc.TableSplit(column, int(lower), int(upper), int(partitions))
    return splits


def run_settings(as_of: str | None, title: str | None) -> Settings:
    """The settings of a run; its clock is the current time unless one is given."""
    settings = Settings().with_as_of(datetime.fromisoformat(as_of) if as_of else datetime.now(tz=timezone.utc))
    return replace(settings, report_title=title) if title else settings


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    settings = run_settings(args.as_of, args.title)
    spark = SparkSession.builder.appName(f"renewal_radar_{args.stage}").getOrCreate()
    folders = nightly.Folders.under(args.root.rstrip("/"))

    def sources():
        if args.jdbc_url:
            password = os.environ[args.jdbc_password_env] if args.jdbc_password_env else None
            given = {"driver": args.jdbc_driver, "user": args.jdbc_user, "password": password}
            properties = {k: v for k, v in given.items() if v is not None}
            return jdbc.read_sources(spark, args.jdbc_url, _pairs(args.table), table_splits(args.split), properties)
        if not args.sources:
            raise SystemExit("--sources or --jdbc-url is needed")
        return read_sources(spark, args.sources)

    if args.stage == "daily":
        result = nightly.daily_run(spark, sources(), folders, settings)
        failed = result.where("status = 'failed'").limit(1).count() > 0
    elif args.stage == "extract":
        result = nightly.lake_extract(spark, sources(), folders.lake)
        failed = result.where("status != 'ok'").limit(1).count() > 0
    elif args.stage == "transform":
        result = nightly.transform_publish(spark, folders.lake, folders.out, settings)
        failed = False
    else:
        result = nightly.notify(spark, folders.out, settings)
        failed = False
    result.show(truncate=False)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
