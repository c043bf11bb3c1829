"""Compare two builds of the warehouse before the newer one is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .warehouse import MODELS, Warehouse

#: How far two floating-point values may lie apart and still count as equal.
TOLERANCE = 0.000001


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row. Hashes pass over NULLs, so which columns are NULL is hashed too."""
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(f"_digest{seed}") for seed in (1, 2)]


def row_changes(before: DataFrame, after: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row: how many rows two versions of a table have, and how many are ``unchanged``, ``removed`` and ``added``.

    Rows match if all columns are equal, NULL to NULL; repeated rows match as often as both versions have them.
    Floating-point values may differ by ``tolerance``: in order of size, values with no larger gap between them form one
    group. Equal rows are counted before they are shuffled, so it costs little that one occurs very often. Tables without
    such values are compared by 128-bit digests of their rows, a fraction of the rows' size."""
    columns, inexact = before.columns, [name for name, kind in before.dtypes if kind in ("double", "float")]
    sides = before.withColumns({"_before": F.lit(1), "_after": F.lit(0)}).unionByName(after.withColumns({"_before": F.lit(0), "_after": F.lit(1)}))
    rows = sides.groupBy(*(columns if inexact else row_digest(columns))).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    if inexact:
        keys = [c for c in columns if c not in inexact]
        for i, name in enumerate(inexact):
            in_order = Window.partitionBy(*keys).orderBy(name)
            value, last = F.col(name), F.lag(name).over(in_order)
            apart = ~value.eqNullSafe(last) & F.coalesce(value - last > tolerance, F.lit(True))
            rows = rows.withColumn("_apart", apart.cast("int")).withColumn(f"_group{i}", F.sum("_apart").over(in_order))
            keys.append(f"_group{i}")
        rows = rows.groupBy(*keys).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return rows.agg(
        total("_before").alias("rows_before"), total("_after").alias("rows_after"), total(F.least("_before", "_after")).alias("unchanged")
    ).withColumns({"removed": F.col("rows_before") - F.col("unchanged"), "added": F.col("rows_after") - F.col("unchanged")})


def compare_builds(before: Warehouse, after: Warehouse) -> DataFrame:
    """:func:`row_changes` of every warehouse table, one row each."""
    tables = [row_changes(before.read(m), after.read(m)).select(F.lit(m).alias("table_name"), "*") for m in MODELS]
    return reduce(DataFrame.unionByName, tables)
