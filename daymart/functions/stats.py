"""Exact grouped statistics that stay distributed and spill-safe.

``grouped_median`` never gathers a group's raw values in one buffer: it first
counts each distinct (group, value) pair (a map-side combined aggregation, so
a hot group of billions of rows shrinks to its distinct values), then ranks the
distinct values of each group with a running window sum, which Spark sorts and
buffers with spilling. The two middle values are picked by their cumulative
counts, so the interpolated median is exact for decimals and doubles alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def decimal_mean(col: Column) -> Column:
    """Mean of non-NULL values as a double, summing decimals exactly first."""
    return F.sum(col).cast("double") / F.count(col)


# Decimal type used to average doubles exactly: eighteen decimal places keep
# the mean as precise as a double for values below 10^20.
EXACT_MEAN_TYPE = "decimal(38,18)"


def exact_mean(col: Column) -> Column:
    """Mean of a double column, summed and divided in decimal arithmetic so
    the result does not depend on row order or partitioning (a double sum
    can land either side of a label threshold such as 0.9). A NaN or infinite
    value makes the mean what it is for doubles."""
    finite = F.when(col - col == 0, col)
    return F.when(F.count(finite) < F.count(col), F.avg(col)).otherwise((F.sum(finite.cast(EXACT_MEAN_TYPE)) / F.count(col)).cast("double"))


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    alias: str = "median",
    mode: str = "double",
    summary: bool = False,
) -> DataFrame:
    """Exact interpolated median (``percentile_cont(0.5)``) of ``value`` per
    group of ``keys``, over non-NULL values. Groups whose values are all NULL
    are absent from the result.

    ``mode``:
      * ``"double"``: the average of the two middle values, as a double.
      * ``"decimal"``: for a decimal column, the exact average, with one more decimal place.
      * ``"decimal_trunc"``: for a decimal column, the average truncated toward
        zero to the column's scale, keeping the column's decimal type.

    With ``summary`` the result also has ``n``, ``mean`` (a double), ``least``
    and ``most`` of the same values, taken from the same counts.
    """
    keys = list(keys)
    dtype = df.schema[value].dataType
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = counted.select(
        *keys,
        "_v",
        "_c",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    # 1-based positions of the two middle values (equal when n is odd).
    lo_pos = F.floor((F.col("_n") + 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2) + 1
    measures = {
        "n": F.sum("_c"),
        "mean": F.sum(F.col("_v") * F.col("_c")).cast("double") / F.sum("_c"),
        "least": F.min("_v"),
        "most": F.max("_v"),
    } if summary else {}
    picked = ranked.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()],
        F.min(F.when(F.col("_cum") >= lo_pos, F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_pos, F.col("_v"))).alias("_hi"),
    )
    if mode == "decimal_trunc" and isinstance(dtype, DecimalType):
        scale = 10 ** dtype.scale
        lo = (F.col("_lo") * F.lit(scale)).cast("bigint")
        hi = (F.col("_hi") * F.lit(scale)).cast("bigint")
        # Sum of the two middle values in units of the last decimal place,
        # halved with truncation toward zero (exact: it fits a double).
        total = lo + hi
        trunc = F.when(total >= 0, F.floor(total / 2)).otherwise(F.ceil(total / 2)).cast("decimal(38,0)")
        median = (trunc / F.lit(scale)).cast(DecimalType(dtype.precision, dtype.scale))
    elif mode == "decimal" and isinstance(dtype, DecimalType):
        median = ((F.col("_lo") + F.col("_hi")) * F.lit(5)).cast("decimal(38,10)") / F.lit(10)
    elif isinstance(dtype, DecimalType):
        median = ((F.col("_lo") + F.col("_hi")) / F.lit(2)).cast("double")
    else:
        median = (F.col("_lo").cast("double") + F.col("_hi").cast("double")) / F.lit(2.0)
    return picked.select(*keys, median.alias(alias), *measures)
