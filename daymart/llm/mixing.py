"""Mixing sources to target weights.

The words of each source are laid end to end and cut into blocks of a fixed
length, shorter ones for small sources. Each source gets as many slots in the mix
as its target needs; the fractions of a slot are rounded over all sources together,
so that small ones are met in total and each has its chance. Every
slot draws its output shard, so a source's counts over the shards are a
multinomial draw with a fixed total. Slots number a source's blocks through a
pseudorandom permutation, round after round, so no block is taken again before
all others have been. Slots and blocks meet in a join on the block's index, and
each stretch of a document knows the output shards that its words stand in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, stored, words

#: Primes that step through a source's blocks; one that doesn't divide their number visits each once.
STEPS = (1048583, 1299709, 1500007)

#: Slots listed from one row, so that a large source's slots are made by many tasks.
SLOTS_PER_ROW = 65536


#: Documents are laid end to end in the order of a hash, in this many parts that are added up side by side.
PARTS = 1024

#: Blocks that a source is cut into at least, if it has as many words.
LEAST_BLOCKS = 8


def block_length(size, block: int):
    """Words in a block of a source of ``size`` words."""
    return F.greatest(F.lit(1), F.least(F.lit(block), F.ceil(size / LEAST_BLOCKS))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, NULL last, take the weights in turn. Together
    they get the whole size; none gets over ``most`` times its own, and what that
    leaves goes to the others by weight. One row per source is sorted in one
    place; rows of documents are not."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = Window.orderBy(F.asc_nulls_last("source"))
    by_source = by_source.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(turn) - 1) % len(weights) + 1),
        "cap": most * F.col("source_size"),
    })
    # By rising cap per weight: the level at which all later sources would stand if all earlier ones were full. The highest holds.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    leveled = by_source.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return leveled.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def drawn_slots(targets: DataFrame, block: int, per_shard: int, seed: int) -> DataFrame:
    """The mix: ``shard``, ``source_key`` and ``block``, one row per block taken."""
    sources = targets.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_length(F.col("source_size"), block)))
    share = F.col("target") / F.col("source_size")
    # Whole slots first; the fractions are added up over sources of rising share, and whoever takes the sum past a half gets a slot.
    sources = sources.withColumns({"share": share, "whole": F.floor(share * F.col("blocks") + 1e-9)})
    sources = sources.withColumn("part", F.greatest(F.lit(0.0), F.round(share * F.col("blocks") - F.col("whole"), 9)).cast("decimal(20,9)"))
    upto = F.sum("part").over(Window.orderBy(F.round("share", 9), F.xxhash64(F.lit(seed), "source"), "source").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sources = sources.withColumn("upto", upto).select("source", "blocks", (F.col("whole") + F.floor(F.col("upto") + F.lit(0.5)) - F.floor(F.col("upto") - F.col("part") + F.lit(0.5))).cast("long").alias("slots"))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / per_shard))
    step = F.when(F.col("blocks") % STEPS[0] != 0, STEPS[0]).when(F.col("blocks") % STEPS[1] != 0, STEPS[1]).otherwise(STEPS[2])
    runs = sources.withColumns({"shards": shards, "step": step}).where("slots > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW))).alias("run")).repartition("source", "run")
    slot = F.explode(F.sequence(F.col("run") * SLOTS_PER_ROW, F.least(F.col("slots"), (F.col("run") + 1) * SLOTS_PER_ROW) - 1))
    return runs.select("*", slot.alias("slot")).select(
        F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), "shards").alias("shard"),
        "source",
        F.pmod(F.pmod("slot", "blocks") * F.col("step") + F.pmod(F.xxhash64(F.lit(seed), "source"), "blocks"), "blocks").alias("block"),
    )


def mixed(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, block: int = 128, per_shard: int = 8192,
    seed: int = 17, text: str = "text", source: str = "source", keep: tuple[str, ...] = ("doc_id",), order: Column | None = None,
) -> DataFrame:
    """What the mix takes of every document.

    Returns the ``keep`` columns with ``size`` (words of the text; none for
    NULL), ``source_size``, ``target``, ``taken`` (words taken, repeats
    counted; at most ``most`` times the size) and ``runs``, the document's
    stretches of words as structs of ``block``, ``length``, ``uses`` and ``shards`` (one output shard for each use). A
    source's taken words differ from its target by less than a block or
    two; blocks have ``block`` words, or an eighth of a source that is smaller than eight of them. Documents are taken in the ``order`` of a hash, of all columns if none is
    given: the same rows give the same mix, however they are stored. Documents
    without words are returned with nothing taken; NULL is a source like any other."""
    order = F.xxhash64(F.lit(seed), *docs.columns) if order is None else order
    sizes = docs.select(*keep, F.col(source).cast("string").alias("__source"), F.size(words(F.col(text))).cast("long").alias("size"), order.alias("order"))
    rows = stored(sizes.withColumns({"part": F.pmod("order", F.lit(PARTS)), "pos": F.monotonically_increasing_id()}), "mix-sizes")
    targets = stored(source_targets(rows.select(F.col("__source").alias("source"), "size"), weights, most), "mix-targets")
    uses = drawn_slots(targets, block, per_shard, seed).groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")).toDF("__of", "__block", "shards")

    earlier = Window.partitionBy("__source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut = block_length(F.sum("n").over(Window.partitionBy("__source")), block)
    bases = rows.groupBy("__source", "part").agg(F.sum("size").alias("n")).select("__source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"), cut.alias("cut"))
    bases = stored(bases.select(F.col("__source").alias("base_source"), F.col("part").alias("base_part"), "base", "cut"), "mix-bases")
    within = Window.partitionBy("part", "__source").orderBy("order", "pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("end", F.sum("size").over(within)).join(
        bases, (F.col("part") == F.col("base_part")) & F.col("__source").eqNullSafe(F.col("base_source"))
    ).withColumns({"end": F.col("base") + F.col("end"), "start": F.col("base") + F.col("end") - F.col("size")})
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / F.col("cut")), F.floor((F.col("end") - 1) / F.col("cut"))))
    pieces = placed.select(*keep, "pos", "__source", "size", "start", "end", "cut", F.explode_outer(blocks).alias("at"))
    pieces = pieces.withColumn("length", F.least("end", (F.col("at") + 1) * F.col("cut")) - F.greatest("start", F.col("at") * F.col("cut")))
    # There are about as many blocks taken as there are blocks: too many to broadcast. Documents without words, and so without a block, are spread.
    index = F.coalesce("at", -1 - F.pmod("pos", F.lit(PARTS)))
    met = pieces.join(uses.hint("merge"), (index == F.col("__block")) & F.col("__source").eqNullSafe(F.col("__of")), "left")
    met = met.withColumn("shards", F.coalesce("shards", F.array().cast("array<long>"))).withColumn("uses", F.size("shards"))
    taken = met.groupBy("pos").agg(
        *(F.first(c).alias(c) for c in (*keep, "__source", "size")),
        F.coalesce(F.sum(F.col("length") * F.col("uses")), F.lit(0)).alias("taken"),
        F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct(F.col("at").alias("block"), "length", "uses", "shards")))).alias("runs"),
    )
    out = taken.join(targets.withColumnRenamed("source", "__of"), F.col("__source").eqNullSafe(F.col("__of")))
    return out.select(*keep, "size", "source_size", "target", "taken", "runs")


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a document appears
    once for each time that any of its words is taken, with the words taken
    that often, in order and with the white space that follows them."""
    kept = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "mix-documents")
    mix = mixed(kept, text=text, keep=("__row",), order=F.xxhash64(*docs.columns), **options)
    runs = mix.where("taken > 0").select("__row", F.col("runs").alias("__runs"))
    copies = kept.join(runs, "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.array_max(F.transform("__runs", lambda r: r["uses"])).cast("int"))))
    start = lambda i: F.aggregate(F.slice("__runs", 1, i), F.lit(0).cast("long"), lambda n, r: n + r["length"])
    spaced = F.regexp_extract_all(F.col(text), F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    chosen = F.flatten(F.transform("__runs", lambda r, i: F.when(r["uses"] >= F.col("__copy"), F.slice("__spaced", (start(i) + 1).cast("int"), r["length"].cast("int"))).otherwise(F.array().cast("array<string>"))))
    whole = F.array_min(F.transform("__runs", lambda r: r["uses"])) >= F.col("__copy")
    copies = copies.withColumn("__spaced", F.when(whole, F.array().cast("array<string>")).otherwise(spaced))
    return copies.withColumn(text, F.when(whole, F.col(text)).otherwise(F.array_join(chosen, ""))).select(*docs.columns)
