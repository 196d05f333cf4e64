"""Session helpers: the UTC clock zone and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: years, months and date texts are UTC values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh folder of its own, which is then recorded
    as the session's checkpoint folder.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getConf().get(WORK_DIR_CONF, None)
    context_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if configured:
        if not context_dir.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context_dir.isDefined():
        return context_dir.get().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {WORK_DIR_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="renewal-radar-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder
