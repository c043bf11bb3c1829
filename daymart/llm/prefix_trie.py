"""Which conversations begin alike: a trie of their turns, with what sharing each beginning saves.

1. A turn becomes a 128-bit hash of role and text; a conversation is the list of its turns.
2. Conversations are range-partitioned by that list and their id, so that those that begin alike are
   neighbours. A beginning or a whole conversation that very many share is cut into several shards like any other range.
3. Each shard numbers its distinct turns and builds a ternary search tree over these numbers, the median
   conversation first, which keeps it balanced. A pass from the last node to the first adds up members, leaves and savings.
4. Only nodes on the way to a shard's first or last conversation can have members in
   other shards. These are merged in groups of neighbouring shards, then groups of groups, until none is open."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, words

#: Turns in a shard, about; and shards merged at once.
SHARD_TURNS, MERGED = 200_000, 64

#: Ids written as one piece of the list of conversations that end at a node.
PIECE = 1000

NOTHING = hashlib.sha256(b"").hexdigest()

#: What a node has in the course of merging. ``first`` and ``last``: on the way to the shard's first or last conversation.
NODE = (
    "shard long, key string, parent_key string, depth long, words long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "first boolean, last boolean, open boolean"
)
SHARD_NODE = f"{NODE}, parent_conv_id long, ends array<string>, ends_sha256 string"


def sequences(turns: DataFrame) -> DataFrame:
    """Each conversation's id and its turns in order, as (hash, other hash, number of words)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("position").alias("p"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.size(words(text)).alias("words"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.when(F.col("position").isNotNull(), turn).alias("turn"))
    in_order = F.transform(F.sort_array("turns"), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words")))
    return rows.groupBy("conv_id").agg(F.collect_list("turn").alias("turns")).select("conv_id", in_order.alias("turns"))


class TernaryTree:
    """Sequences of numbers. Node 0 is the start of all; every other node has a number and
    links to siblings with lower and higher numbers. ``below`` is one of a node's children, 0 if it has none."""

    def __init__(self) -> None:
        self.number, self.lower, self.higher, self.below, self.parent, self.depth = [0], [0], [0], [0], [-1], [0]

    def added(self, number: int, parent: int) -> int:
        for values, value in ((self.number, number), (self.lower, 0), (self.higher, 0), (self.below, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            values.append(value)
        return len(self.number) - 1

    def insert(self, sequence: list[int]) -> int:
        """The node at which ``sequence`` ends."""
        node = 0
        for number in sequence:
            links, at = self.below, node
            while links[at]:
                at = links[at]
                if self.number[at] == number:
                    node = at
                    break
                links = self.lower if number < self.number[at] else self.higher
            else:
                links[at] = node = self.added(number, node)
        return node


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle one first, then those of both halves and so on."""
    parts = [(0, n)]
    while parts:
        a, b = parts.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            parts += [(a, middle), (middle + 1, b)]


def close(parent: list[int], is_open: list[bool], words: list[int], n_convs: list[int], children: list[int], leaves: list[int], saved: list[int]) -> None:
    """Complete the nodes that aren't open and add them to their parents, children before parents (which have lower numbers)."""
    for i in range(len(parent) - 1, -1, -1):
        if is_open[i]:
            continue
        leaves[i] = leaves[i] or 1
        saved[i] += (n_convs[i] - 1) * words[i]
        if parent[i] >= 0:
            children[parent[i]] += 1
            leaves[parent[i]] += leaves[i]
            saved[parent[i]] += saved[i]


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard's conversations, which come ordered by their turns and ids."""
    rows = pa.Table.from_batches(batches, pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("words", pa.int32())])))])).combine_chunks()
    if not rows.num_rows:
        return
    turns = pa.concat_arrays(rows["turns"].chunks)
    a, b, n_words = (turns.flatten().field(c).to_numpy() for c in ("a", "b", "words"))
    _, first_at, numbers = np.unique(np.stack([a, b], axis=1), axis=0, return_index=True, return_inverse=True)
    numbers, ids = numbers.reshape(-1).tolist(), rows["conv_id"].to_pylist()
    ends = [0, *np.cumsum(turns.value_lengths().to_numpy()).tolist()]
    lists = [numbers[i:j] for i, j in pairwise(ends)]
    starts = [i for i in range(len(lists)) if not i or lists[i] != lists[i - 1]]

    tree, members = TernaryTree(), {}
    for i in medians(len(starts)):
        members[tree.insert(lists[starts[i]])] = ids[starts[i] : [*starts[i + 1 : i + 2], len(ids)][0]]
    size, parent = len(tree.number), tree.parent
    n_convs, least = [0] * size, [ids[0]] * size
    for node in range(size):
        own = members.get(node, ())
        n_convs[node], least[node] = len(own), own[0] if own else None
    for node in range(size - 1, 0, -1):
        up = parent[node]
        n_convs[up] += n_convs[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])

    paths = []
    for sequence in (lists[0], lists[-1]):
        node, path = tree.insert(sequence), set()  # it is there already
        while node >= 0:
            path.add(node)
            node = parent[node]
        paths.append(path)
    is_open = [False] * size
    keys: list[str | None] = [None] * size
    for node in sorted(paths[0] | paths[1]):
        is_open[node] = True
        turn = first_at[tree.number[node]] if node else None
        keys[node] = hashlib.blake2b(keys[parent[node]].encode() + a[turn].tobytes() + b[turn].tobytes(), digest_size=16).hexdigest() if node else "start"
    counted = [0, *n_words[first_at[tree.number[1:]]].tolist()] if size > 1 else [0]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    close(parent, is_open, counted, n_convs, children, leaves, saved)

    listed = [",".join(map(str, members[i])) if i in members and not is_open[i] else "" for i in range(size)]
    pieces = [[",".join(map(str, members[i][k : k + PIECE])) for k in range(0, len(members[i]), PIECE)] if is_open[i] and i in members else None for i in range(size)]
    columns = {
        "shard": [TaskContext.get().partitionId()] * size,
        "key": keys,
        "parent_key": [keys[p] if p >= 0 else None for p in parent],
        "depth": tree.depth,
        "words": counted,
        "conv_id": least,
        "n_convs": n_convs,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "first": [i in paths[0] for i in range(size)],
        "last": [i in paths[1] for i in range(size)],
        "open": is_open,
        "parent_conv_id": [least[p] if p >= 0 and not is_open[p] else None for p in parent],
        "ends": pa.array(pieces, pa.list_(pa.string())),
        "ends_sha256": [hashlib.sha256(x.encode()).hexdigest() if x else NOTHING for x in listed],
    }
    yield from pa.table({c: pa.array(v, pa.string()) if c.endswith("key") else v for c, v in columns.items()}).to_batches(max_chunksize=10_000)


def merged(all_shards: bool):
    """Merge the open nodes of neighbouring shards. Those on the way to the first or last
    conversation of them all stay open, unless these are ``all_shards``."""

    def merge(nodes: pd.DataFrame) -> pd.DataFrame:
        shard = nodes["shard"]
        nodes = nodes.assign(first=nodes["first"] & (shard == shard.min()), last=nodes["last"] & (shard == shard.max()))
        sums = dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_tokens"), "sum")
        one = nodes.groupby("key", as_index=False).agg({"parent_key": "first", "depth": "first", "words": "first", "conv_id": "min", "first": "any", "last": "any"} | sums)
        one = one.sort_values("depth", ignore_index=True)
        place = {key: i for i, key in enumerate(one["key"])}
        one["open"] = (one["first"] | one["last"]) & (not all_shards)
        counts = [one[c].tolist() for c in ("words", "n_convs", "n_children", "n_leaves", "saved_tokens")]
        close([place.get(key, -1) for key in one["parent_key"]], one["open"].tolist(), *counts)
        one["n_children"], one["n_leaves"], one["saved_tokens"] = counts[2:]
        one["shard"] = nodes["merged_shard"].iloc[0]
        return one

    return merge


def ends_hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which come in order, joined by commas."""
    key = digest = None
    for batch in batches:
        done = []
        for next_key, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist()):
            if next_key != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = next_key, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.string()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (``depth`` 0) to whole ones.

    ``turns`` has ``conv_id`` (whole numbers), ``position``, ``role`` and ``text``; further columns are ignored. A row
    with a NULL position isn't a turn and only says that the conversation exists. Turns at one position are ordered by
    a hash of their content. NULL roles and texts are empty; rows without a ``conv_id`` belong to no conversation. An
    empty table gives an empty result. A conversation is handled as one row of 20 bytes a turn.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, ``parent_conv_id`` that of the beginning
    one turn shorter. ``n_children`` counts the beginnings one turn longer, ``n_leaves`` the longest ones from here on.
    ``saved_tokens`` are the words that needn't be read again if every beginning from here on is
    read once. ``ends_sha256`` is the hash of the ids of the conversations that end here, ascending and joined by commas."""
    spark = turns.sparkSession
    all_turns = stored(sequences(turns), "conversations")
    total = all_turns.agg(F.coalesce(F.sum(F.size("turns") + 1), F.lit(0))).first()[0]
    n_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TURNS + 1)
    ranged = all_turns.repartitionByRange(n_shards, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = stored(ranged.mapInArrow(shard_nodes, SHARD_NODE), "trie-nodes")

    left, done = nodes.where("open"), []
    n_shards = (nodes.agg(F.max("shard")).first()[0] or 0) + 1
    while n_shards:
        n_shards = 0 if n_shards <= MERGED else -(-n_shards // MERGED)
        grouped = left.select(*(c.split()[0] for c in NODE.split(", ")), F.floor(F.col("shard") / MERGED).alias("merged_shard")).groupBy("merged_shard")
        now = stored(grouped.applyInPandas(merged(all_shards=not n_shards), NODE), "merged-nodes")
        done.append(now.where("not open"))
        left = now.where("open")
    shared = done[0]
    for more in done[1:]:
        shared = shared.unionByName(more)

    pieces = nodes.where("open").select("key", "shard", F.posexplode("ends").alias("nth", "piece"))
    hashes = pieces.repartition("key").sortWithinPartitions("key", "shard", "nth").mapInArrow(ends_hashed, "key string, ends_sha256 string")
    shared = stored(shared.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))), "shared-nodes")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    own = [c for c in RESULT if c != "parent_conv_id"]
    within = nodes.where("not open and parent_key is null")
    below_shared = nodes.where("not open and parent_key is not null").select(*own, "parent_key").unionByName(shared.select(*own, "parent_key"))
    return within.select(*RESULT).unionByName(below_shared.join(parents, "parent_key", "left").select(*RESULT))
