"""Session helpers: where jobs write their tables and checkpoints.

Output locations come from the session, never from a machine-local
temporary folder, so the same code runs on a laptop or a cluster:

* ``spark.daymart.warehouse.dir`` if set, else ``spark.sql.warehouse.dir``,
  is the root for written warehouse tables and streaming progress.
* ``spark.checkpoint.dir`` (or the context's checkpoint directory) is used to
  cut lineage; only when it is unset is a folder under the warehouse root
  chosen.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.daymart.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_root(spark: SparkSession, input_dir: str, job: str) -> str:
    """A location for the tables one job writes from one input folder."""
    norm = input_dir.rstrip("/")
    tag = os.path.basename(norm) or "input"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{warehouse_root(spark)}/daymart/{tag}-{digest}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one under the
    warehouse root only when the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/daymart/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


#: How many files one task may write at a time. A table stored by month has a file open for each month.
OPEN_FILES_CONF, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 100


#: How tables are written. Hashed keys are most of the large ones; Zstandard halves them, Spark's default codec can't.
PARQUET_OPTIONS = {"compression": "zstd"}


def write_folders_unsorted(spark: SparkSession) -> None:
    """Let tasks that write one folder per value keep a file open for each, up to :data:`OPEN_FILES`. Otherwise
    Spark first sorts all rows of a task by folder, which spills large tables to disk. A limit
    that the session already has stands."""
    if int(spark.conf.get(OPEN_FILES_CONF, "0")) == 0:
        spark.conf.set(OPEN_FILES_CONF, str(OPEN_FILES))


def build_session(app_name: str = "daymart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, for command-line use."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
