"""Pieces shared by the corpus operators: word rules and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; none for a NULL, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the session's checkpoints and read
    it back. The folder is shared by all executors, so work done so far
    survives the loss of any of them, and later steps plan with true sizes."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with two more columns: ``part``, the task that wrote the
    row, and ``pos``, unique and ascending within a part. Once stored the
    numbers stay, so sums per part and sums within a part agree even if an
    input is split differently when read again."""
    return stored(df.withColumns({"part": F.spark_partition_id(), "pos": F.monotonically_increasing_id()}), name)


_held: dict[str, object] = {}


def remembered(name: str, make: Callable[[], object]) -> object:
    """What a Python worker keeps from task to task under ``name``, made if it isn't there. Only
    one thing is kept, so the memory of operators that run one after another doesn't add up."""
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]
