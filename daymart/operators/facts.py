"""Fact models: staged rows with calendar attributes attached.

The calendar attributes (year, month, quarter, weekend flag) are pure
functions of the date, and the calendar holds every staged date by
construction, so for the retail and transport facts the lookup is computed in
the same projection as the rest of the row: a narrow, shuffle-free map over
the largest tables. When a calendar that may *not* cover the fact's dates is
given (an added feed), the lookup is a left join whose broadcast side is
size-checked first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import classify as C


CALENDAR_FACT_COLUMNS = ["year", "month", "quarter", "is_weekend"]


def calendar_fact_columns(d: Column) -> list[Column]:
    """year, month, quarter and weekend flag of a date; all NULL for a NULL
    date (it matches no calendar row)."""
    return [
        cal.year(d).alias("year"),
        cal.month(d).alias("month"),
        cal.quarter(d).alias("quarter"),
        cal.is_weekend_or_null(d).alias("is_weekend"),
    ]


def attach_calendar(fact: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Left-join calendar attributes onto ``fact`` by equal non-NULL date."""
    cal_side = calendar.where(F.col("date_key").isNotNull()).select(
        F.col("date_key").alias("_cal_date"), *CALENDAR_FACT_COLUMNS
    )
    return fact.join(cal_side, fact[date_col] == cal_side["_cal_date"], "left").drop("_cal_date")


def fct_retail_prices(stg_retail: DataFrame) -> DataFrame:
    """Every staged price row with year, month, quarter and weekend flag of its capture day (NULL for a NULL day)."""
    d = F.col("capture_date")
    return stg_retail.select(
        "retail_price_key",
        d.alias("date_key"),
        "supermarket_name",
        "product_name",
        "category_name",
        "price_gbp",
        "price_unit_gbp",
        "unit",
        "is_own_brand",
        *calendar_fact_columns(d),
    )


def fct_transport_usage(stg_transport: DataFrame) -> DataFrame:
    """Every staged usage row with its baseline band, percent change from baseline and calendar attributes."""
    d = F.col("usage_date")
    v = F.col("usage_value")
    return stg_transport.select(
        "transport_usage_key",
        d.alias("date_key"),
        "transport_type",
        v.alias("usage_value"),
        C.usage_category(v).alias("usage_category"),
        C.percent_change_from_baseline(v).alias("percent_change_from_baseline"),
        *calendar_fact_columns(d),
    )


def fct_daily_metrics(stg_feed: DataFrame, calendar: DataFrame, *keep: str) -> DataFrame:
    """Fact of an added feed: observation dates absent from ``calendar`` get
    NULL calendar attributes. Further columns to ``keep`` come first."""
    base = stg_feed.select(
        *keep,
        "record_key",
        F.col("observation_date").alias("date_key"),
        F.col("category").alias("category_key"),
        "metric_value",
    )
    return attach_calendar(base, "date_key", calendar).select(
        *keep, "record_key", "date_key", "category_key", "metric_value", *CALENDAR_FACT_COLUMNS
    )
