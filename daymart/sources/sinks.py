"""Writers and publishers for built tables.

Every write replaces earlier output (``mode("overwrite")``); nothing is
appended unless a function says so. Tables are written as directories of
Parquet files by the executors in parallel: nothing is coalesced into one file
or routed through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..session import PARQUET_OPTIONS, warehouse_root

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` as Parquet, replacing earlier output."""
    writer = df.write.mode("overwrite").options(**PARQUET_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_parquet(df: DataFrame, path: str) -> str:
    """Append ``df`` to the Parquet folder at ``path``."""
    df.write.mode("append").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with one header line of the column names, NULL as an empty field,
    dates as YYYY-MM-DD, booleans as true/false and RFC 4180 quoting."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


# Stands in for a quoted empty field while reading, so it is not taken for
# NULL (an unquoted empty field); mapped back to "" after parsing.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a table written by :func:`write_csv` with its own types: an
    unquoted empty field is NULL, a quoted one an empty string. Quoted texts may
    hold line breaks, so each file is read by one task."""
    options = dict(CSV_OPTIONS, emptyValue=_EMPTY_MARK, multiLine="true", lineSep="\n")
    df = spark.read.schema(schema).options(**options).option("mode", "FAILFAST").csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table written by this library."""
    return spark.read.parquet(path)


def row_count(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet table (answered from file footers)."""
    return spark.read.parquet(path).count()


def in_one_scan(folders: list[str]) -> list[str]:
    """Path patterns for ``folders``, those beside each other in one."""
    beside: dict[str, list[str]] = {}
    for folder in folders:
        parent, name = folder.rsplit("/", 1)
        beside.setdefault(parent, []).append(name)
    return [f"{parent}/{names[0] if len(names) == 1 else '{' + ','.join(names) + '}'}" for parent, names in beside.items()]


def publish_view(spark: SparkSession, folders: list[str], name: str, descriptions: dict[str, str]) -> None:
    """Register the Parquet ``folders`` of a table as the view ``name`` with a description of each column, replacing
    an earlier one. The catalog keeps it, so other sessions can query it."""
    columns = spark.read.parquet(folders[0]).columns
    described = ", ".join(f"`{c}` COMMENT '{descriptions[c].replace(chr(39), chr(92) + chr(39))}'" for c in columns)
    rows = " UNION ALL ".join(f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM parquet.`{paths}`" for paths in in_one_scan(folders))
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` ({described}) AS {rows}")


def publish_table(df: DataFrame, name: str, descriptions: dict[str, str]) -> None:
    """Store ``df`` as the table ``name`` with a description of each column, replacing an earlier definition. The
    rows go to a new folder, so queries on the earlier table can finish, and
    another session can publish the name again."""
    path = f"{warehouse_root(df.sparkSession)}/published/{name}-{uuid.uuid4().hex}"
    described = df.select(*(F.col(c).alias(c, metadata={"comment": descriptions[c]}) for c in df.columns))
    described.write.mode("overwrite").format("parquet").options(path=path, **PARQUET_OPTIONS).saveAsTable(name)


def preview(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """A few rows of a written table, in no set order."""
    return spark.read.parquet(path).limit(n)
