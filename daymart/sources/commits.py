"""Which files make up a set of tables, as numbered commits.

Every write goes to a folder of its own. A commit lists the folders that make
up each table; it is written last and never changed, so readers see all of a
change or nothing of it. Whoever has read a commit can go on reading its files
while others build, and a job that stops halfway leaves the last commit as it was."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import PARQUET_OPTIONS, write_folders_unsorted

COMMIT_SCHEMA = "number long, kind string, name string, value string"

#: Seconds after which a commit that was begun and can't be read counts as left by a stopped job.
ABANDONED_S = 30


#: The column that names a table's month folders. It is part of the path only.
MONTH = "stored_month"

#: Spark's name for the folder of rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def month_folder(day: dt.date | None) -> str:
    """Name of the folder with the rows of ``day``'s month; rows without a date have one of their own."""
    return f"{MONTH}={day:%Y-%m-01}" if day else f"{MONTH}={NO_MONTH}"


class OutdatedState(RuntimeError):
    """Another job committed first, so what this one built lacks the other's changes."""


class TableSet:
    """The tables under ``root`` as the newest commit had them when this object last looked."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.refresh()

    def refresh(self) -> None:
        """Turn to the newest commit."""
        self.number, self.files, self.batches = 0, {}, set()
        log = self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
        try:
            commits = log.parquet(f"{self.root}/_commits")
            newest = commits.agg(F.max("number")).first()[0]
        except AnalysisException:  # nothing was ever committed here
            return
        # One row per folder and batch of one commit.
        for row in commits.where(F.col("number") == F.lit(newest)).collect():
            if row["kind"] == "file":
                self.files.setdefault(row["name"], []).append(row["value"])
            elif row["kind"] == "batch":
                self.batches.add(row["value"])
        self.number = newest or 0

    def write(self, df: DataFrame, name: str) -> str:
        """Write ``df`` to a new folder for table ``name``; no table changes yet."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        return path

    def write_months(self, df: DataFrame, name: str, day: str) -> list[str]:
        """Like :meth:`write`, with a folder for each month of the column ``day``; returns these."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        write_folders_unsorted(self.spark)
        df.withColumn(MONTH, F.trunc(day, "month")).write.options(**PARQUET_OPTIONS).partitionBy(MONTH).parquet(path)
        # Any reader lists files; this one needs no schema, so it also does so where there are no rows.
        written = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).inputFiles()
        return [f"{path}/{month}" for month in sorted({file.split("/")[-2] for file in written})]

    def commit(self, files: dict[str, list[str]], batches: set[str]) -> None:
        """Make ``files`` (folders by table) and ``batches`` the new state. Raises
        :class:`OutdatedState` if another job has committed since this object last looked."""
        rows = [("file", name, path) for name, paths in files.items() for path in paths] + [("batch", "", b) for b in batches]
        rows.append(("end", "", ""))
        number = self.number + 1
        while True:
            log = self.spark.createDataFrame([(number, *r) for r in rows], COMMIT_SCHEMA).coalesce(1)
            try:
                log.write.mode("error").parquet(f"{self.root}/_commits/{number:012d}")
                break
            except AnalysisException as taken:
                if "PATH_ALREADY_EXISTS" not in str(taken):
                    raise
                until = time.monotonic() + ABANDONED_S
                while (newest := TableSet(self.spark, self.root).number) < number and time.monotonic() < until:
                    time.sleep(1)
                if newest >= number:
                    raise OutdatedState(f"{self.root} has commit {newest}, this job read {self.number}: refresh and build again") from taken
                number += 1
        self.number, self.files, self.batches = number, files, batches
