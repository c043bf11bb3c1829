"""Texts as rows of a token matrix, ready for training.

Each task tokenizes its documents, gathers them up to a fixed number of tokens
and packs those by best-fit decreasing, finding the tightest open row in a
segment tree. Nothing is shuffled, and a task holds one gathering at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .packing import END_ID, best_fit
from .tokens import word_ids

MATRIX = "sequence_id long, length int, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"


def token_matrix(docs: DataFrame, vocabulary: str, width: int = 4096, gathered: int = 4_000_000, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pack the texts' ids, each closed by an end id, into rows of ``width`` ids.

    ``input_ids`` and ``position_ids`` are matrix rows of little-endian unsigned
    integers (16 bits where the vocabulary and width fit, else 32), filled up with
    zeros beyond ``length``. Segment i spans ``cu_seqlens[i]`` to
    ``cu_seqlens[i + 1]``, holds ``doc_ids[i]`` from its token ``doc_starts[i]``
    on, and restarts the positions. Longer documents are cut into full rows and a
    rest, so the rows give back every document. A NULL or empty text is its end id alone."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(vocabulary)
        id_type = "<u2" if table.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        position_type = "<u2" if width <= 1 << 16 else "<u4"
        schema = pa.schema([("sequence_id", pa.int64()), ("length", pa.int32()), ("input_ids", pa.binary()), ("position_ids", pa.binary()),
                            ("cu_seqlens", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64()))])
        name = TaskContext.get().partitionId() << 32
        segments: list[tuple] = []

        def pack() -> Iterator[pa.RecordBatch]:
            nonlocal name, segments
            row_of, _, free = best_fit(np.array([len(s[2]) for s in segments]), width)
            # Longest first within a row, as they were placed.
            order = sorted(range(len(segments)), key=lambda i: (row_of[i], -len(segments[i][2])))
            starts = np.searchsorted(row_of[order], np.arange(len(free) + 1))
            out = []
            for row in range(len(free)):
                held = [segments[i] for i in order[starts[row] : starts[row + 1]]]
                ends = np.cumsum([0, *(len(s[2]) for s in held)])
                ids, positions = np.zeros(width, id_type), np.zeros(width, position_type)
                ids[: ends[-1]] = np.concatenate([s[2] for s in held])
                positions[: ends[-1]] = np.concatenate([np.arange(len(s[2])) for s in held])
                out.append((name, ends[-1], ids.tobytes(), positions.tobytes(), ends, [s[0] for s in held], [s[1] for s in held]))
                name += 1
            segments = []
            for i in range(0, len(out), 256):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out[i : i + 256]), schema)], schema=schema)

        held = 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), table.of(batch.column(1).to_pylist())):
                ids = np.append(np.frombuffer(ids, "<u4"), END_ID).astype(id_type)
                segments += ((doc, at, ids[at : at + width]) for at in range(0, len(ids), width))
                held += len(ids)
            if held >= gathered:
                yield from pack()
                held = 0
        if segments:
            yield from pack()

    return docs.select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(rows, MATRIX)
