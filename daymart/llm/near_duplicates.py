"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Texts with equal shingle sets are one node from the start, however many.
2. Nodes whose signatures agree in a whole band share a bucket.
3. In every bucket all nodes are held against its most connected one, and
   confirmed links join nodes to components. A large group of copies is nearly
   settled by this, with as many comparisons as it has members.
4. Buckets that still hold several components compare the rest, in blocks
   of bounded size: signatures are compared a batch of hashes at a time, and a
   pair is dropped once the posterior probability that it is similar enough falls below the
   chosen chance of a miss. Only pairs from different components count, each in one bucket.
5. For the documents in such pairs, shingles that none of the others has are
   counted. Each bucket is held against the document with the smallest share
   of these, and the counts bound what other pairs can share. That rules
   out many variants of one text that are each just too far from the rest.
6. The others are compared once more, now also by how many shingles each has in
   a thousand cells: two sets share at most the smaller count of every cell. So hardly a pair leaves
   its bucket that isn't a link, and what does is confirmed on the full shingle sets.

So all links that connect different components are found, but never all pairs of a group."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import numbered, stored
from .shingles import factors, shingle_sets

#: Two sets at the threshold of 0.8 share no band with probability (1 - 0.8^4)^24, about 3 in a million.
BANDS, ROWS = 24, 4

#: Hashes compared before a pair is judged again.
BATCH = 16

#: Chance of dropping a pair that is similar enough, at each judgement.
MISS = 1e-6

#: Members of a bucket that are compared with as many others at once.
BLOCK = 1024

#: Cells that a set's shingles are counted in, by the leading bits of their hashes.
CELL_BITS = 10


TIMES, PLUS = (factors(BANDS * ROWS, series).astype(np.uint32)[:, None] for series in (3, 4))


def signature(shingles: np.ndarray) -> bytes:
    """The least value of each hash function over the set."""
    x, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 2048):  # stays in the processor's cache
        np.minimum(least, (TIMES * x[i : i + 2048] + PLUS).min(axis=1), out=least)
    return least.tobytes()


def sketches(docs: DataFrame, text: Column, width: int, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, a hash of the text, set size, two hashes that identify the set, and its signature."""
    keep = (*keep, "body")
    docs = docs.withColumn("body", F.xxhash64(text))
    schema = docs.select(*keep).schema.add("n_shingles", "long").add("f1", "long").add("f2", "long").add("signature", "binary")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column(len(keep)).to_pylist(), width):
                f1, f2 = (int((s * m ^ (s >> np.uint64(29))).sum(dtype=np.uint64).astype(np.int64)) for m in factors(2, 5)) if len(s) else (0, 0)
                rows.append((len(s), f1, f2, signature(s) if len(s) else None))
            made = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names=schema.names)

    return docs.select(*keep, text.cast("binary").alias("__text")).mapInArrow(sketch, schema)


def needed_matches(threshold: float, miss: float) -> list[int]:
    """For each number of hashes compared, the fewest matches with which a pair
    stays: with an even prior, the posterior of a similarity of at least the
    threshold is the chance of no more matches in one draw more."""
    least = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, k = 0.0, -1
        while total < miss:
            k += 1
            total += math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k)
        least.append(k)
    return least


def similar(a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Which rows of two signature matrices may still be similar enough; those that can't be leave early."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int32)
    for i, k in enumerate(least):
        at = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (a[alive, at] == b[alive, at]).sum(axis=1)
        alive, matches = alive[matches >= k], matches[matches >= k]
    return alive


def plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures leave them a chance to be similar enough."""
    least = needed_matches(percent / 100, MISS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(len(batch), -1) for c in ("x", "y"))
                yield batch.select(["a", "b"]).take(pa.array(similar(x, y, least)))

    ends = [nodes.select(F.col("node").alias(n), F.col("signature").alias(s)) for n, s in (("a", "x"), ("b", "y"))]
    return pairs.join(ends[0], "a").join(ends[1], "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets share at least ``percent`` of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ends = [sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("a", "x"), ("b", "y"))]
    return pairs.join(ends[0], "a").join(ends[1], "b").select("a", "b", "x", "y").mapInArrow(confirm, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every linked node.

    Alternates between tying a node's larger neighbours to its least one and
    tying its smaller ones to the least of them, until nothing changes; the number of turns grows
    with the logarithm of the longest path."""
    edges, before = links, None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(small_least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(small_least.select("a", F.col("m").alias("b"))).distinct(), "component-links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now


def across(members: DataFrame, percent: int, as_pairs: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that share a bucket and may be
    similar enough, or only the nodes in such pairs, each as both ``a`` and ``b``.

    ``members`` has ``bucket``, ``band``, ``node``, ``component``,
    ``signature``, the bucket's size ``n``, the set's size ``n_shingles``, ``common``, the most that it can share, and for pairs the set's ``cells``."""
    least = needed_matches(percent / 100, MISS)
    # Blocks of a bucket meet in pairs, so a member is copied once per block and no group outgrows two blocks.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
        "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "band", "node", "component", "signature", "n_shingles", "common", *["cells"] * as_pairs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(group: pa.Table) -> pa.RecordBatch:
            node, part, own, size, common = (group[c].to_numpy() for c in ("node", "component", "own", "n_shingles", "common"))
            sig = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(len(group), -1)
            band, twice = group["band"][0].as_py(), group["i"][0].as_py() != group["j"][0].as_py()
            found, close = [], np.zeros(len(group), bool)
            if as_pairs:
                cells = np.frombuffer(b"".join(group["cells"].to_pylist()), np.uint8).reshape(len(group), -1)
                beyond = size - cells.sum(axis=1, dtype=np.int64)  # what full cells could not count
            for k in range(len(group) - 1):
                rest = np.arange(k + 1, len(group))
                rest = rest[(part[rest] != part[k]) & ((own[rest] != own[k]) | (not twice))]
                most = np.minimum(common[rest], common[k])
                rest = rest[100 * most >= percent * (size[rest] + size[k] - most)]
                if len(rest):
                    rest = rest[similar(np.broadcast_to(sig[k], (len(rest), sig.shape[1])), sig[rest], least)]
                    # A pair that agrees in an earlier band as well is found there.
                    same = (sig[rest, : band * ROWS] == sig[k, : band * ROWS]).reshape(len(rest), band, ROWS).all(axis=2).any(axis=1)
                    rest = rest[~same]
                    if as_pairs:
                        most = np.minimum(cells[rest], cells[k]).sum(axis=1, dtype=np.int64) + np.minimum(beyond[rest], beyond[k])
                        rest = rest[100 * most >= percent * (size[rest] + size[k] - most)]
                        found.append(np.stack([np.full(len(rest), node[k]), node[rest]]))
                    elif len(rest):
                        close[k] = close[rest] = True
            a, b = np.hstack(found) if found else (node[close], node[close])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.stack([table[c].to_numpy() for c in ("bucket", "i", "j")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(table)]
            for start, end in zip(cuts, cuts[1:]):
                piece = table.slice(start, end - start)
                if held and any(held[-1][c][0] != piece[c][0] for c in ("bucket", "i", "j")):
                    yield pairs(pa.concat_tables(held))
                    held = []
                if len(piece):
                    held.append(piece)
        if held:
            yield pairs(pa.concat_tables(held))

    return dealt.repartition("meeting").sortWithinPartitions("bucket", "i", "j").drop("meeting").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Groups of documents linked by at least ``percent`` shared shingles.

    Returns per row ``key``, the ``keep`` columns, ``n_shingles``,
    ``component_id`` (the least key reachable over links) and ``kept`` (whether
    the key is that one). Texts without words link with nothing and are their
    own component. Rows that repeat a key with the same text are one document and
    all kept or all not. A row with a NULL key is kept only if nothing in its component has a key."""
    found = stored(sketches(docs.select(F.col(key).cast("long").alias(key), *keep, text), F.col(text), width, (key, *keep)), "sketches")
    # One node per distinct set; xxhash64 tells apart texts that one key may have.
    nodes = numbered(
        found.where("n_shingles > 0").groupBy("n_shingles", "f1", "f2").agg(F.min(key).alias("least"), F.min(F.struct(F.col(key).isNull(), F.col(key).alias("key"), "body")).alias("source"), F.first("signature").alias("signature")), "set-nodes",
    ).withColumnRenamed("pos", "node")
    bands = nodes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.struct(
        b.alias("band"), F.xxhash64(b, F.substr("signature", b * (4 * ROWS) + 1, F.lit(4 * ROWS))).alias("bucket")))).alias("at")).select("node", "at.*")
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(bands.join(shared, "bucket"), "bucket-members")

    # The member with the most company over all its buckets is likely the text that the others vary.
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    mates = stored(nodes.join(company, "node").select("node", "company", "source.key", "source.body", "n_shingles", "signature"), "bucket-mates")
    pivots = members.join(mates.select("node", "company"), "node").groupBy("bucket").agg(F.max_by("node", F.struct("company", "node")).alias("b"))
    pairs = members.join(pivots, "bucket").where("node != b").select(F.col("node").alias("a"), "b").distinct()

    sets = stored(full_sets(docs, mates, width, text, key), "shingle-sets")
    links = stored(confirmed(plausible(pairs, mates, percent), sets, percent), "pivot-links")
    placed = members.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 != c2").select("bucket")
    rest = stored(placed.join(open_buckets, "bucket"), "open-buckets")
    whole = rest.join(mates.select("node", "signature", "n_shingles", F.col("n_shingles").alias("common")), "node")
    close = stored(across(whole, percent, as_pairs=False).select(F.col("a").alias("node")).distinct(), "close-nodes")

    # Of those that are left, the one with the smallest share of shingles of its own is each bucket's second pivot.
    rest = rest.join(stored(shared_shingles(sets.join(close, "node")), "shared-shingles"), "node")
    centres = rest.groupBy("bucket").agg(F.max_by(F.struct(F.col("node").alias("b"), F.col("component").alias("other")), F.struct(F.col("common") / F.col("size"), "node")).alias("centre")).select("bucket", "centre.*")
    pairs = rest.join(centres, "bucket").where("component != other").select(F.col("node").alias("a"), "b").distinct()
    links = stored(links.union(confirmed(pairs, sets, percent)), "centre-links")
    rest = rest.drop("component").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = rest.withColumnRenamed("size", "n_shingles").join(mates.select("node", "signature"), "node").join(tallied(sets.join(close, "node")), "node")
    links = stored(links.union(confirmed(across(rest, percent, as_pairs=True), sets, percent)), "links")
    groups = components(links)

    labelled = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = labelled.join(names, "component").select("n_shingles", "f1", "f2", "component_id")
    out = found.join(ids, ["n_shingles", "f1", "f2"], "left")
    component = F.when(F.col("n_shingles") == 0, F.col(key)).otherwise(F.col("component_id"))
    return out.select(key, *keep, "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col(key)).alias("kept"))


def tallied(sets: DataFrame) -> DataFrame:
    """``node`` and ``cells``, how many of its shingles lie in each cell, one byte a cell (255 for more)."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((np.frombuffer(s, np.uint64) >> np.uint64(64 - CELL_BITS)).astype(np.int64) for s in batch.column("shingles").to_pylist())
            counts = [np.minimum(np.bincount(c, minlength=1 << CELL_BITS), 255).astype(np.uint8).tobytes() for c in cells]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(counts, pa.binary())], ["node", "cells"])

    return sets.select("node", "shingles").mapInArrow(tally, "node long, cells binary")


def shared_shingles(sets: DataFrame) -> DataFrame:
    """``node``, ``size`` and ``common``, how many of its shingles some other of these sets has too."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("shingles").to_pylist()
            node = np.repeat(batch.column("node").to_numpy(), [len(h) // 8 for h in held])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.frombuffer(b"".join(held), np.int64))], ["node", "shingle"])

    every = sets.select("node", "shingles").mapInArrow(listed, "node long, shingle long")
    # A shingle that only one set has is summed up under that set; the rest of the set's size is shared.
    own = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    size = sets.select("node", (F.octet_length("shingles") / 8).cast("long").alias("size"))
    return size.join(own, "node", "left").select("node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))


#: Bits of the filter that spares documents without a bucket mate the shuffle (4 MB).
FILTER_BITS = 1 << 25


def filtered(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``body`` no source has, by a bitmap of a fixed size."""
    bit = F.pmod("body", F.lit(FILTER_BITS))
    bits = sources.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = rows.withColumns({"page": F.bitmap_bucket_number(bit), "at": F.bitmap_bit_position(bit)}).join(F.broadcast(bits), "page")
    return known.where(F.getbit(byte, F.pmod("at", F.lit(8)).cast("int")) == 1)


def full_sets(docs: DataFrame, sources: DataFrame, width: int, text: str, key: str) -> DataFrame:
    """``node`` and ``shingles`` (sorted 64-bit hashes), each node's from one of its documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([s.tobytes() for s in shingle_sets(batch.column("text").to_pylist(), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), made], ["node", "shingles"])

    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("body"))
    found = filtered(rows, sources).drop("page", "at", "bits").withColumnRenamed("body", "hash").join(
        sources.select("node", "key", "body"), (F.col("hash") == F.col("body")) & F.col("doc").eqNullSafe(F.col("key")))
    return found.select("node", F.col("text").cast("binary").alias("text")).dropDuplicates(["node"]).mapInArrow(sets, "node long, shingles binary")
