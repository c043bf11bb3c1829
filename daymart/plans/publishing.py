"""Publish built tables for SQL users and other tools: named views and
stored tables in the session catalog, CSV exports and quick previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.descriptions import COLUMN_DESCRIPTIONS
from ..sources import sinks
from .warehouse import MODELS, Warehouse

VIEW_MODELS = ["stage_retail_prices", "stage_transport_usage", "combined_daily_metrics"]
CATALOG_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("kind", StringType()), StructField("row_count", LongType())]
)


def publish_catalog(wh: Warehouse) -> DataFrame:
    """Register the staging tables as views over their files and store the
    mart tables, all for any session of the same catalog (replacing earlier definitions and contents), each under
    its stored table name. Returns (name, kind, row_count) per name, counted
    by querying the published name."""
    spark, published = wh.spark, []
    for model, (name, _, _) in MODELS.items():
        if model in VIEW_MODELS:
            sinks.publish_view(spark, wh.state.files[wh.name(model)], name, COLUMN_DESCRIPTIONS)
            kind = "view"
        else:
            sinks.publish_table(wh.read(model), name, COLUMN_DESCRIPTIONS)
            kind = "table"
        published.append((name, kind, spark.table(name).count()))
    return spark.createDataFrame(published, CATALOG_SCHEMA)


DICTIONARY_SCHEMA = "table_name string, position int, column_name string, data_type string, description string, row_count long, null_count long"


def data_dictionary(spark: SparkSession) -> DataFrame:
    """Every column of the published tables and views with its description, as the catalog has them,
    and how many of its values are NULL. Each table is counted in one pass over it."""
    rows = []
    for name, _, _ in MODELS.values():
        columns = spark.catalog.listColumns(name)
        total, *present = spark.table(name).agg(F.count(F.lit(1)), *(F.count(F.col(f"`{c.name}`")) for c in columns)).first()
        rows += [(name, i, c.name, c.dataType, c.description, total, total - n) for i, (c, n) in enumerate(zip(columns, present), 1)]
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back with its own
    column types."""
    sinks.write_csv(df, path)
    return sinks.read_csv(spark, path, df.schema)
