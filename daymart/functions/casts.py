"""Strict casts: a value that cannot convert fails the job instead of
silently becoming NULL, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_10_4 = "decimal(10,4)"
DECIMAL_10_2 = "decimal(10,2)"


def strict_cast(col: Column, to_type: str, name: str) -> Column:
    """Cast ``col`` to ``to_type``; raise a job error on a non-NULL value that
    does not convert (overflow, NaN, malformed text). Decimal casts round half
    away from zero."""
    casted = col.try_cast(to_type)
    message = F.concat(F.lit(f"strict cast of {name} to {to_type} failed for value "), col.cast("string"))
    return F.when(col.isNotNull() & casted.isNull(), F.raise_error(message)).otherwise(casted)
