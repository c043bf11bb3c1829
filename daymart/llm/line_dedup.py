"""Drop lines that many documents repeat (menus, notices, shared passages), all but those of one document.

Only hashes of lines are compared:

1. Each long enough line gives the hash of its key (trimmed, A-Z lower-cased), its document and its position.
2. The hashes are range-partitioned and sorted by document and position. One pass over the
   sorted rows meets each hash's first document, which keeps its lines, and counts the others.
3. The few hashes that hold so many rows that one task shouldn't get them are counted in a grouped
   aggregation instead, where each task sends one row per hash.
4. Per document the result is a bitmap of its lines, compressed to its runs of kept lines.

Texts are needed again only where the kept lines are put together (:func:`kept_text`)."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACES, let, stored

#: Hashes that may be counted apart. Any other one holds less than about a thousandth of all lines.
COMMON = 1000


def line_keys(text: Column) -> Column:
    """The lines' keys: no white space at either end, A-Z in lower case."""
    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(plain, "\n"), lambda line: F.btrim(line, F.lit(SPACES)))


def long_lines(docs: DataFrame, text: str, key: str, least_chars: int) -> DataFrame:
    """A row for each line of at least ``least_chars`` code points: two hashes of its key, its
    document's id and text hash, its position and how many lines the document has."""
    whole = F.coalesce(F.col(text), F.lit(""))
    hashes = F.transform(line_keys(whole), lambda line: F.when(F.length(line) >= least_chars, F.struct(F.xxhash64(line).alias("h"), F.hash(line).alias("g"))))
    found = docs.select(F.col(key).alias("doc"), F.xxhash64(whole).alias("text_hash"), hashes.alias("hashes"))
    rows = found.select("doc", "text_hash", F.size("hashes").alias("n_lines"), F.posexplode("hashes").alias("pos", "line"))
    return rows.where("line is not null").select("line.h", "line.g", "doc", "text_hash", "n_lines", "pos")


def repeated_lines(lines: DataFrame, least_docs: int) -> DataFrame:
    """The rows of ``lines`` to drop: those of hashes found in at least ``least_docs`` documents, except in the largest one."""
    found = lines.agg(F.expr(f"approx_top_k(h, {COMMON}, {10 * COMMON})").alias("top"))
    common = F.broadcast(stored(found.select(F.explode("top.item").alias("h")), "common-lines"))  # at most COMMON rows
    apart = lines.join(common, "h", "left_semi")
    counts = apart.select("h", "g", "doc").distinct().groupBy("h", "g").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("keeper"))
    counts = F.broadcast(counts.where(F.col("n_docs") >= least_docs))  # one row per common hash (and second hash)
    from_common = apart.join(counts, ["h", "g"]).where(~F.col("doc").eqNullSafe(F.col("keeper")))

    same = Window.partitionBy("h", "g")
    last_first = F.desc_nulls_last("doc")
    ranged = lines.join(common, "h", "left_anti").repartitionByRange("h").sortWithinPartitions("h", "g", last_first, "pos")
    passed = ranged.withColumn("nth_doc", F.dense_rank().over(same.orderBy(last_first))).withColumn("n_docs", F.max("nth_doc").over(same))
    from_others = passed.where((F.col("n_docs") >= least_docs) & (F.col("nth_doc") > 1))
    columns = ["doc", "text_hash", "n_lines", "pos"]
    return from_common.select(*columns).unionByName(from_others.select(*columns))


def runs_kept(gone: Column, n_lines: Column) -> Column:
    """The runs between the ascending positions ``gone``, as (start, length)."""
    before, after = F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(n_lines))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")))
    return F.filter(runs, lambda run: run["length"] > 0)


def line_keeps(docs: DataFrame, text: str = "text", key: str = "doc_id", least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``keep``, the runs of lines to keep (columns of these names are replaced).

    A line goes if its key has at least ``least_chars`` code points and occurs in at least ``least_docs``
    documents, unless its document has the largest id of these. NULL and empty texts are one empty
    line. Rows with one id count as one document, as do those without an id, which come
    before all others. An empty table gives an empty result."""
    gone = repeated_lines(stored(long_lines(docs, text, key, least_chars), "lines"), least_docs)
    gone = gone.groupBy("doc", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("gone"), F.max("n_lines").alias("n_lines"))
    bitmaps = gone.select(F.col("doc").alias("__doc"), F.col("text_hash").alias("__text"), F.size("gone").alias("__dropped"), runs_kept(F.col("gone"), F.col("n_lines")).alias("__keep"))
    whole = F.coalesce(F.col(text), F.lit(""))
    all_docs = docs.withColumns({"__hash": F.xxhash64(whole), "__lines": F.size(F.split(whole, "\n"))})
    out = all_docs.join(bitmaps, F.col(key).eqNullSafe(F.col("__doc")) & (F.col("__hash") == F.col("__text")), "left")
    every_line = F.array(F.struct(F.lit(0).alias("start"), F.col("__lines").alias("length")))
    columns = {
        "n_lines": F.col("__lines").cast("long"),
        "n_dropped": F.coalesce("__dropped", F.lit(0)).cast("long"),
        "keep": F.coalesce("__keep", every_line),
    }
    return out.withColumns(columns).drop("__hash", "__lines", "__doc", "__text", "__dropped", "__keep")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` in the runs ``keep``, joined by line feeds."""
    return let(F.split(F.coalesce(text, F.lit("")), "\n"), lambda lines: F.array_join(F.flatten(F.transform(keep, lambda run: F.slice(lines, run["start"] + 1, run["length"]))), "\n"))
