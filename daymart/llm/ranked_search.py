"""The documents that match each query best, by the Best Position Algorithm.

1. Every document becomes a short row: how many terms it has and how often those of the queries. Counts
   over all documents come from these rows, and with them the weight of each term.
2. Each task takes its documents in shards of bounded size. A shard has a list for each
   term: the documents that hold it, highest impact first.
3. A query reads the lists of its terms side by side from the top. A document is scored in full when it is first
   met: direct accesses to the other lists find its impacts there and mark its positions as seen.
   Up to its best position a list has been seen without a gap, often further than it was read. So no
   document still unseen scores more than the impacts there add up to, and reading stops
   once that is strictly below the k-th best score (an equal one could still win by its smaller id).
4. A task keeps the best of its shards, which stops the later ones sooner. The tasks' bests are ranked at the end.

The scores are whole numbers, the same however the documents are split."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

#: Bytes of letters, digits and everything beyond ASCII stay, A-Z in lower case; all others separate terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Documents in a shard, and distinct terms of the queries searched together. A task needs two bytes for each combination.
SHARD, TERMS = 8192, 8192

#: Positions read at first in every list, and how much further each time.
FIRST_READ, FURTHER = 64, 2

#: Stands for a missing document id, and sorts behind all others.
NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


@dataclass
class Queries:
    """Queries searched together: their ids, the numbers of their terms, and the number of each term."""

    ids: list
    terms: list[np.ndarray]
    numbers: dict[bytes, int]


def in_blocks(queries: Iterable[tuple[object, str | None]]) -> Iterator[Queries]:
    """Queries of up to :data:`TERMS` distinct terms at a time. Rows with one id are one query with the terms of all."""
    block: dict[object, set[bytes]] = {}
    known: set[bytes] = set()

    def made() -> Queries:
        numbers = {term: i for i, term in enumerate(sorted(known))}
        return Queries(list(block), [np.array(sorted(numbers[t] for t in terms), np.int64) for terms in block.values()], numbers)

    for name, text in queries:
        terms = set(terms_of(text.encode() if text else None))
        if name not in block and block and len(known | terms) > TERMS:
            yield made()
            block, known = {}, set()
        block.setdefault(name, set()).update(terms)
        known |= terms
    if block:
        yield made()


def counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Of each document (``doc``, ``text`` as bytes) with a term: its number of terms and its counts of the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, found, times, ends = [], [], [], [], [0]
            for row, text in enumerate(batch.column("text").to_pylist()):
                terms = terms_of(text)
                if not terms:
                    continue
                counts = Counter(terms)
                held = [(numbers[t], n) for t, n in counts.items() if t in numbers]
                rows.append(row)
                sizes.append(len(terms))
                found += [t for t, _ in held]
                times += [n for _, n in held]
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), *lists], ["doc", "n", "terms", "times"])

    return docs.mapInArrow(count, "doc long, n long, terms array<int>, times array<int>")


class Shard:
    """The impact lists of some documents. ``place`` has each document's position in each list, counted from 1; 0: not in it."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = batch.column("doc").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        rows = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
        size = 50 + 50 * batch.column("n").to_numpy()[rows] * n_docs // n_terms
        impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * size))
        order = np.lexsort((-impact, terms))
        self.rows, self.impact = rows[order], np.append(impact[order], 0)
        self.start = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.place = np.zeros((len(weights), batch.num_rows), np.uint16)
        self.place[terms[order], self.rows] = np.arange(len(order)) - self.start[terms[order]] + 1

    def best(self, terms: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents, the ``k`` best among them unless they are worse than ``k`` scores already ``known``."""
        terms = terms[self.start[terms + 1] > self.start[terms]]
        start, end = self.start[terms], self.start[terms + 1]
        seen = [np.zeros(n + 1, bool) for n in end - start]
        best_place = np.zeros(len(terms), np.int64)
        met, all_rows, scores = np.zeros(len(self.ids), bool), [], known
        read, step = 0, FIRST_READ
        while len(terms):
            next_read = start[:, None] + np.arange(read, read + step)
            rows = np.unique(self.rows[next_read[next_read < end[:, None]]])
            rows = rows[~met[rows]]
            met[rows] = True
            place = self.place[terms[:, None], rows].astype(np.int64)
            scores = np.concatenate([scores, self.impact[np.where(place, start[:, None] + place - 1, -1)].sum(axis=0)])
            all_rows.append(rows)
            for i, marks in enumerate(seen):
                marks[place[i][place[i] > 0] - 1] = True
                best_place[i] += marks[best_place[i] :].argmin()  # the mark behind the last position is never set
            bound = self.impact[np.where(start + best_place < end, start + best_place, -1)].sum()
            kth = np.partition(scores, -k)[-k] if len(scores) >= k else 0
            if bound < max(kth, 1):  # documents without a score don't count
                break
            read, step = read + step, step * FURTHER
        rows = np.concatenate(all_rows) if all_rows else np.zeros(0, np.int64)
        return self.ids[rows], scores[len(known) :]


def searched(counts: DataFrame, queries: Queries, k: int, id_type: str) -> DataFrame:
    """The ``k`` best documents of each task for each query."""
    total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_docs, n_terms = total[0], total[1]
    found = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = np.zeros(len(queries.numbers), np.int64)
    for term, df in found.collect():  # one row per term of the queries
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.zeros(0, np.int64) for _ in queries.ids]
        scores = [np.zeros(0, np.int64) for _ in queries.ids]
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                shard = Shard(batch.slice(at, SHARD), weights, n_docs, n_terms)
                for q, terms in enumerate(queries.terms):
                    new_ids, new_scores = shard.best(terms, k, scores[q])
                    both, score = np.concatenate([ids[q], new_ids]), np.concatenate([scores[q], new_scores])
                    top = np.lexsort((both, -score))[:k]
                    top = top[score[top] > 0]
                    ids[q], scores[q] = both[top], score[top]
        names = pa.array([name for name, found in zip(queries.ids, ids) for _ in found], schema_type)
        docs = np.concatenate([*ids, np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays([names, pa.array(docs, mask=docs == NO_ID), pa.array(np.concatenate([*scores, np.zeros(0, np.int64)]))], ["query", "doc", "score"])

    schema_type = pa.string() if id_type == "string" else pa.int64()
    return counts.where(F.size("terms") > 0).mapInArrow(search, f"query {id_type}, doc long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50, text: str = "text", key: str = "doc_id", query: str = "item_id") -> DataFrame:
    """For each query the ``k`` documents with the highest scores above 0: ``query``, ``rank`` (from 1), ``key`` and ``score``.
    Equal scores rank by document id, a NULL id last.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case. NULL
    and empty texts have none: as a document they don't count, as a query they find nothing. Every document
    row ranks on its own. ``queries`` may hold any number of rows; the documents are read once per
    :data:`TERMS` distinct terms. Document ids are whole numbers, query ids whole numbers or texts."""
    id_type = "string" if dict(queries.dtypes)[query] == "string" else "long"
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    rows = queries.select(F.col(query).cast(id_type), text).toLocalIterator()
    found = docs.sparkSession.createDataFrame([], f"query {id_type}, doc long, score long")
    for block in in_blocks(map(tuple, rows)):
        found = found.unionByName(searched(stored(counted(texts, block.numbers), "term-counts"), block, k, id_type))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))))
    return ranked.where(F.col("rank") <= k).select(F.col("query").alias(query), "rank", F.col("doc").alias(key), "score")
