"""Contiguous shards of near-equal size.

Sizes are summed per input task, the totals of the tasks become prefix sums,
and the line of all rows is cut at equal distances. No row is moved to find its
shard, and a row's place follows from its task's base and a running sum within
the task, so no step sees more than one task's rows at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import numbered, stored


def byte_shards(docs: DataFrame, shards: int = 16, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut ``docs``, in its stored order, into ``shards`` runs of near-equal bytes.

    Returns the ``keep`` columns with ``size`` (UTF-8 bytes of the text plus
    one, as a line would take; a NULL text has none), ``text_crc32``, ``shard``
    and ``slot`` (place within the shard, gapless from 0). A shard differs from
    the mean by at most its first and last document. An empty table gives an
    empty result; with fewer rows than shards some shards stay empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = numbered(docs.select(*keep, (F.octet_length(body).cast("long") + 1).alias("size"), F.crc32(body.cast("binary")).alias("text_crc32")), "shard-sizes")
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    # One row per task of the stored table, which Spark's driver tracks anyway.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bases = stored(totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base_bytes"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base_rows"),
        F.ceil(F.sum("bytes").over(whole) / shards).alias("width"),
    ), "shard-bases")
    within = Window.partitionBy("part").orderBy("pos")
    middle = F.col("base_bytes") + F.sum("size").over(within) - F.expr("size - size div 2")
    placed = rows.join(F.broadcast(bases), "part").select(
        *keep, "size", "text_crc32",
        F.least(F.floor(middle / F.col("width")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("base_rows") + F.row_number().over(within) - 1).alias("row"),
    )
    placed = stored(placed, "shard-rows")
    # At most one row per shard.
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(*keep, "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))
