"""Staging models: type each raw feed and add a hashed row key.

Each is a single narrow ``select`` (no shuffle), so staging scales with the
number of input splits. Keys hash the *raw* values, computed in the same
projection as the casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from ..functions.casts import DECIMAL_10_2, DECIMAL_10_4, strict_cast
from ..functions.keys import as_text, surrogate_key

STAGED_RETAIL_COLUMNS = [
    "capture_date",
    "supermarket_name",
    "product_name",
    "category_name",
    "price_gbp",
    "price_unit_gbp",
    "unit",
    "is_own_brand",
    "retail_price_key",
]


def _to_date(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, DateType):
        return F.col(name)
    if isinstance(dtype, StringType):
        return strict_cast(F.col(name), "date", name)
    return F.col(name).cast("date")


def stage_retail_prices(raw: DataFrame) -> DataFrame:
    """One row per raw row: calendar day of the capture, prices as
    decimal(10,4) (a price that does not fit fails the job), text and flag
    columns unchanged, and ``retail_price_key`` = MD5 of the raw capture time
    text, store and product."""
    ts_type = raw.schema["capture_date"].dataType
    extra = [c for c in raw.columns if c.startswith("_")]
    return raw.select(
        _to_date(raw, "capture_date").alias("capture_date"),
        F.col("supermarket_name"),
        F.col("product_name"),
        F.col("category_name"),
        strict_cast(F.col("price_gbp"), DECIMAL_10_4, "price_gbp").alias("price_gbp"),
        strict_cast(F.col("price_unit_gbp"), DECIMAL_10_4, "price_unit_gbp").alias("price_unit_gbp"),
        F.col("unit"),
        F.col("is_own_brand").cast("boolean").alias("is_own_brand"),
        surrogate_key(
            as_text(F.col("capture_date"), ts_type), F.col("supermarket_name"), F.col("product_name")
        ).alias("retail_price_key"),
        *extra,
    )


def stage_retail_with_capture_time(raw: DataFrame) -> DataFrame:
    """The staged retail rows plus the raw capture timestamp as
    ``capture_time``, for analyses that order captures within a day."""
    staged = stage_retail_prices(raw.withColumn("_capture_time", F.col("capture_date")))
    return staged.withColumnRenamed("_capture_time", "capture_time")


def stage_transport_usage(raw: DataFrame) -> DataFrame:
    """One row per raw row: ``usage_date``, ``transport_type`` as received,
    ``usage_value`` as double and ``transport_usage_key`` = MD5 of the date
    text and the type."""
    date_type = raw.schema["date"].dataType
    return raw.select(
        _to_date(raw, "date").alias("usage_date"),
        F.col("transport_type"),
        strict_cast(F.col("value"), "double", "value").alias("usage_value"),
        surrogate_key(as_text(F.col("date"), date_type), F.col("transport_type")).alias("transport_usage_key"),
    )


# Characters removed from both ends of an added feed's category: space and
# no-break space (tabs and inner spaces are kept).
FEED_TRIM_CHARS = "\u0020\u00a0"


def stage_generic_feed(
    raw: DataFrame,
    date_column: str = "date_column",
    category_column: str = "category_column",
    value_column: str = "value_column",
) -> DataFrame:
    """Stage an added daily feed, given which of its columns hold the date,
    the category and the value: typed date, trimmed category, two-decimal value
    and a record key over the raw date text and the untrimmed category."""
    date_type = raw.schema[date_column].dataType
    return raw.select(
        _to_date(raw, date_column).alias("observation_date"),
        F.btrim(F.col(category_column), F.lit(FEED_TRIM_CHARS)).alias("category"),
        strict_cast(F.col(value_column), DECIMAL_10_2, value_column).alias("metric_value"),
        surrogate_key(as_text(F.col(date_column), date_type), F.col(category_column)).alias("record_key"),
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views
# under their names; tests compare the Spark models with it. Doubles are
# rounded to decimals from their shortest text form, half away from zero.
STAGE_RETAIL_PRICES_SQL = """
select
    cast(capture_date as date) as capture_date,
    supermarket_name,
    product_name,
    category_name,
    cast(cast(price_gbp as varchar) as decimal(10,4)) as price_gbp,
    cast(cast(price_unit_gbp as varchar) as decimal(10,4)) as price_unit_gbp,
    unit,
    is_own_brand,
    md5(strftime(capture_date, '%Y-%m-%d %H:%M:%S') || supermarket_name || product_name) as retail_price_key
from retail_price_captures
"""

STAGE_TRANSPORT_USAGE_SQL = """
select
    cast(date as date) as usage_date,
    transport_type,
    cast(value as double) as usage_value,
    md5(cast(date as varchar) || transport_type) as transport_usage_key
from transport_use
"""

STAGE_GENERIC_FEED_SQL = """
select
    cast(date_column as date) as observation_date,
    trim(category_column, ' ' || chr(160)) as category,
    cast(cast(value_column as varchar) as decimal(10,2)) as metric_value,
    md5(cast(date_column as varchar) || category_column) as record_key
from feed_observations
"""
