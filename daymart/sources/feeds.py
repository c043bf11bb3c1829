"""Readers for the raw feeds, each with a declared schema.

Declaring the schema avoids a schema-inference pass over the data, keeps
types stable across files and lets Parquet scans prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RETAIL_RAW_SCHEMA = StructType(
    [
        StructField("capture_date", TimestampNTZType()),
        StructField("supermarket_name", StringType()),
        StructField("product_name", StringType()),
        StructField("category_name", StringType()),
        StructField("price_gbp", DoubleType()),
        StructField("price_unit_gbp", DoubleType()),
        StructField("unit", StringType()),
        StructField("is_own_brand", BooleanType()),
    ]
)

TRANSPORT_RAW_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("transport_type", StringType()),
        StructField("value", DoubleType()),
    ]
)

RELEASES_RAW_SCHEMA = StructType([StructField("published_on", DateType()), *TRANSPORT_RAW_SCHEMA.fields])

FEED_RAW_SCHEMA = StructType(
    [
        StructField("date_column", DateType()),
        StructField("category_column", StringType()),
        StructField("value_column", DoubleType()),
    ]
)

RETAIL_TABLE = "retail_price_captures"
TRANSPORT_TABLE = "transport_use"
RELEASES_TABLE = "transport_releases"
FEED_TABLE = "feed_observations"


def table_path(input_dir: str, table: str) -> str:
    """The Parquet file of ``table`` in ``input_dir``."""
    return f"{input_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet file, or a folder or glob of files as one table.
    Columns are matched by name, so files with another column order read the
    same."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_retail(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """The raw retail feed. With ``tasks`` its rows are dealt evenly to that many
    tasks, which helps where a file is one large row group that a single task reads."""
    df = read_parquet(spark, path, RETAIL_RAW_SCHEMA)
    return df.repartition(tasks) if tasks else df


def read_transport(spark: SparkSession, path: str) -> DataFrame:
    """The raw transport feed with its declared schema."""
    return read_parquet(spark, path, TRANSPORT_RAW_SCHEMA)


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """Released transport values, each with the day of its release."""
    return read_parquet(spark, path, RELEASES_RAW_SCHEMA)


def read_generic_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw added daily feed with its declared schema."""
    return read_parquet(spark, path, FEED_RAW_SCHEMA)


def read_retail_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All Parquet files of a folder as one retail table; an empty folder
    gives an empty table with the raw schema."""
    return (
        spark.read.schema(RETAIL_RAW_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def read_transport_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    date_format: str = "yyyy-MM-dd",
    schema: StructType = TRANSPORT_RAW_SCHEMA,
) -> DataFrame:
    """Read the transport feed as published: CSV with a header line and the
    declared column types. A line that does not parse fails the job
    (FAILFAST) rather than being dropped or nulled. Quoted fields keep their
    leading and trailing spaces; an empty field is NULL."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("dateFormat", date_format)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
        .csv(path)
    )


def read_input_tables(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw retail and transport feeds of an input folder."""
    return (
        read_retail(spark, table_path(input_dir, RETAIL_TABLE)),
        read_transport(spark, table_path(input_dir, TRANSPORT_TABLE)),
    )
