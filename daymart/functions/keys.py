"""Hashed surrogate keys and the text forms they hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the parts joined with no
    separator; NULL if any part is NULL (``concat`` semantics)."""
    return F.md5(F.concat(*parts))


def as_text(col: Column, dtype: DataType) -> Column:
    """Render a date, timestamp or string column the way SQL casts it to text:
    dates as ``YYYY-MM-DD`` and timestamps as ``YYYY-MM-DD HH:MM:SS``."""
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")
