"""Packing token sequences into as few fixed-length rows as possible.

Documents become pieces of at most a row's length. Groups of pieces, dealt out
at random, are packed by best-fit decreasing. Dual feasible functions give each
group a lower bound on its rows: a group that meets the bound is as good as it
can be on its own. Groups that miss it hand over the pieces of all rows with
room to spare, those that meet it only the pieces of their emptiest row; what is handed
over is dealt out anew to fewer groups and packed again. Only lengths are packed;
the pieces' token ids join their places at the end."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import numbered, stored
from .tokens import word_ids

#: Ends every document.
END_ID = 1

#: Documents whose ids are held at once.
TOGETHER = 500


class Capacities:
    """Open rows by free room, in a segment tree that counts them: finds the
    row that fits a piece most tightly in steps logarithmic in the capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def add(self, row: int, room: int, sign: int = 1) -> None:
        if sign > 0:
            self.rows[room].append(row)
        at = self.leaves + room
        while at:
            self.count[at] += sign
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room that holds ``length``, and its room."""
        at = self.leaves + length
        while not self.count[at]:
            while at & 1:  # nothing to the right below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        row = self.rows[room].pop()
        self.add(row, room, -1)
        return row, room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's row and offset, and each row's free room."""
    row_of, offset, free, open_rows = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), [], Capacities(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        row, room = open_rows.take(length) or (len(free), capacity)
        if row == len(free):
            free.append(capacity)
        row_of[i], offset[i], free[row] = row, capacity - room, room - length
        if free[row]:
            open_rows.add(row, free[row])
    return row_of, offset, np.array(free, np.int64)


def least_rows(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the rows. For each threshold up to half the capacity,
    pieces over capacity less threshold count as whole rows and those below the threshold as nothing."""
    count = np.bincount(lengths, minlength=capacity + 1)
    number, tokens = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    small = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - small]
    rest = tokens[capacity - small] - np.where(small > 0, tokens[small - 1], 0)
    return int((whole + -(-rest // capacity)).max())


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece: ``key``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers) and ``ids`` (little-endian unsigned integers of 16
    bits where the vocabulary fits, else 32). A document is its text's ids and an end
    id, so a NULL or empty text is one piece of length 1. Only documents longer than
    ``capacity`` are cut."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = word_ids(vocabulary), END_ID.to_bytes(4, "little")
        id_type = "<u2" if table.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in (whole.slice(i, TOGETHER) for whole in batches for i in range(0, len(whole), TOGETHER)):
            rows = []
            for k, ids in zip(batch.column(0).to_pylist(), table.of(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((k, piece, at // 4, len(part) // 4, zlib.crc32(part), np.frombuffer(part, "<u4").astype(id_type).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["key", "piece", "start", "length", "ids_crc32", "ids"])

    schema = "key long, piece int, start long, length long, ids_crc32 long, ids binary"
    return docs.select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(cut, schema).withColumnRenamed("key", key)


def packed(pieces: DataFrame, capacity: int, per_group: int = 60_000, rounds: int = 4) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``capacity``) with ``sequence_id`` and
    ``offset``, which has no gaps within a sequence. A group holds about
    ``per_group`` pieces. An empty table gives an empty result."""
    held = numbered(pieces, "pack-pieces").drop("part")
    loose, settled = held.select("pos", F.col("length").cast("long")), []
    schema = "pos long, length long, sequence_id long, offset long"

    for turn in range(rounds):
        groups = max(1, math.ceil(loose.count() / per_group))
        last = groups == 1 or turn == rounds - 1

        def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            lengths = group["length"].to_numpy()
            row, offset, free = best_fit(lengths, capacity)
            name = (turn << 58) + (int(key[0]) << 24) + row
            if not last:
                missed = len(free) > least_rows(lengths, capacity)
                handed = free > 0 if missed else np.arange(len(free)) == free.argmax()
                name = pd.Series(name, dtype="Int64").mask(handed[row])
            return group.drop(columns="__group").assign(sequence_id=np.asarray(name) if last else name.array, offset=offset)

        dealt = loose.withColumn("__group", F.pmod(F.xxhash64("pos", F.lit(turn)), F.lit(groups)))
        done = stored(dealt.groupBy("__group").applyInPandas(pack, schema), "packed")
        settled.append(done.where("sequence_id IS NOT NULL"))
        if last:
            break
        loose = done.where("sequence_id IS NULL").drop("sequence_id", "offset")
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return held.join(out.drop("length"), "pos").drop("pos")
