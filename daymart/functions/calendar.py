"""Calendar attributes of a date column, all computed by built-in Spark
expressions (no lookup table needed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year(d: Column) -> Column:
    return F.year(d).cast("bigint")


def month(d: Column) -> Column:
    return F.month(d).cast("bigint")


def day(d: Column) -> Column:
    return F.dayofmonth(d).cast("bigint")


def quarter(d: Column) -> Column:
    return F.quarter(d).cast("bigint")


def day_of_week(d: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("bigint")


def day_of_year(d: Column) -> Column:
    return F.dayofyear(d).cast("bigint")


def week_of_year(d: Column) -> Column:
    """ISO week number; the year stays the calendar year."""
    return F.weekofyear(d).cast("bigint")


def is_weekend_or_null(d: Column) -> Column:
    """Saturday or Sunday; NULL for a NULL date."""
    return F.dayofweek(d).isin(1, 7)


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday; false for a NULL date."""
    return F.coalesce(is_weekend_or_null(d), F.lit(False))


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", d).cast("date")


def calendar_columns(d: Column) -> list[Column]:
    """The full dim_date attribute list, in table order."""
    return [
        d.alias("date_key"),
        d.alias("date_value"),
        year(d).alias("year"),
        month(d).alias("month"),
        day(d).alias("day"),
        quarter(d).alias("quarter"),
        day_of_week(d).alias("day_of_week"),
        day_of_year(d).alias("day_of_year"),
        week_of_year(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"),
        month_name(d).alias("month_name"),
        day_name(d).alias("day_name"),
    ]
