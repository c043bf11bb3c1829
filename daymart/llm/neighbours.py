"""Nearest neighbours by inner product, over sharded proximity graphs.

Vectors are dealt to shards of bounded size. Each shard links its vectors in a
directed graph: a greedy search from a central vector proposes neighbours, and
pruning drops a proposal when an edge already kept leads clearly closer to
it, so that the few edges left point in different directions. Every query is then searched in
every shard with a beam, and the best of all shards are its answer.

Inner products become distances by one more component that gives all vectors
of a shard the same length. Equal vectors are one vertex, and rows that repeat
an id and its vector are one row."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored as written

#: Vectors in a shard, about.
SHARD = 8192

#: Edges per vertex after pruning; twice as many may gather before the next one.
DEGREE = 32

#: How much closer a kept edge must lead to a proposal to rule it out.
RELAX = 1.2

#: Vertices searched at once, and those of a beam that are followed in one step.
TOGETHER, STEP = 256, 4


class Graph:
    """A pruned directed graph over the rows of ``x``, searched with beams."""

    def __init__(self, x: np.ndarray, width: int = 64, seed: int = 3):
        norms = np.einsum("ij,ij->i", x, x)
        # The added component less its highest value: distances stay, and beside a very long vector float32 still tells the others apart.
        added = -norms / (np.sqrt(norms.max() - norms) + np.sqrt(norms.max()))
        self.x = np.hstack([x, added[:, None]]).astype(np.float32)
        n, rng = len(x), np.random.default_rng(seed)
        self.edges = np.full((n, 2 * DEGREE), -1, np.int32)
        self.edges[:, : DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
        self.start = int(((self.x - self.x.mean(axis=0)) ** 2).sum(axis=1).argmin())
        order = rng.permutation(n)
        for i in range(0, n, TOGETHER):
            some = order[i : i + TOGETHER]
            found, _ = self.search(self.x[some], width)
            proposed = np.hstack([found, self.edges[some]])
            kept = self.pruned(some, proposed)
            self.edges[some] = -1
            self.edges[some, :DEGREE] = kept
            self.link_back(np.repeat(some, DEGREE), kept.ravel())

    def distances(self, q: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances of each query to its own row of vertices; infinite for none (-1)."""
        y = self.x[ids]
        d = (q * q).sum(axis=1)[:, None] + np.einsum("ijk,ijk->ij", y, y) - 2 * np.matmul(y, q[:, :, None])[:, :, 0]
        return np.where(ids < 0, np.inf, np.maximum(d, 0))

    def products(self, q: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Inner products of each query with its own row of vertices, negative so that the nearest is lowest; infinite for none (-1)."""
        return np.where(ids < 0, np.inf, -np.matmul(self.x[ids], q[:, :, None])[:, :, 0])

    def search(self, q: np.ndarray, width: int, apart=None) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vertices found per query, nearest first, with how far ``apart`` they are (by default squared distances)."""
        apart = apart or self.distances
        rows = np.arange(len(q))[:, None]
        ids = np.full((len(q), width), -1, np.int32)
        ids[:, 0] = self.start
        d = apart(q, ids)
        followed = ids < 0
        seen = np.zeros((len(q), len(self.x) + 1), bool)  # the last column stands for no vertex
        seen[:, [self.start, -1]] = True
        while not followed.all():
            at = np.argpartition(np.where(followed, np.inf, d), STEP - 1, axis=1)[:, :STEP]
            from_here = np.where(followed[rows, at], -1, ids[rows, at])
            followed[rows, at] = True
            near = np.where(from_here[:, :, None] < 0, -1, self.edges[from_here]).reshape(len(q), -1)
            near = np.where(seen[rows, near], -1, near)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            seen[rows, near] = True
            near = near[:, (near >= 0).any(axis=0)]
            ids, d = np.hstack([ids, near]), np.hstack([d, apart(q, near)])
            followed = np.hstack([followed, near < 0])
            best = np.argpartition(d, width - 1, axis=1)[:, :width]
            ids, d, followed = ids[rows, best], d[rows, best], followed[rows, best]
        order = np.argsort(d, axis=1, kind="stable")
        return ids[rows, order], d[rows, order]

    def pruned(self, vertices: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Up to :data:`DEGREE` of the proposed neighbours per vertex, diverse ones first kept."""
        proposed = np.where(proposed == vertices[:, None], -1, proposed)
        proposed = np.sort(proposed, axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
        d = self.distances(self.x[vertices], proposed)
        y = self.x[proposed]
        length = np.einsum("ijk,ijk->ij", y, y)
        between = length[:, :, None] + length[:, None, :] - 2 * np.matmul(y, y.transpose(0, 2, 1))
        rows, kept = np.arange(len(vertices)), np.full((len(vertices), DEGREE), -1, np.int32)
        for k in range(DEGREE):
            nearest = d.argmin(axis=1)
            some = np.isfinite(d[rows, nearest])
            if not some.any():
                break
            kept[some, k] = proposed[rows, nearest][some]
            d = np.where(RELAX**2 * between[rows, nearest] <= d, np.inf, d)
            d[rows, nearest] = np.inf
        return kept

    def link_back(self, source: np.ndarray, target: np.ndarray) -> None:
        """Add an edge from every target to its source; vertices out of room are pruned first."""
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        turn = np.arange(len(target)) - np.searchsorted(target, target)
        for k in range(0, int(turn.max(initial=-1)) + 1):
            v, new = target[turn == k], source[turn == k]
            full = v[self.edges[v, -1] >= 0]
            for i in range(0, len(full), TOGETHER):
                some = full[i : i + TOGETHER]
                kept = self.pruned(some, self.edges[some])
                self.edges[some] = -1
                self.edges[some, :DEGREE] = kept
            free = (self.edges[v] < 0).argmax(axis=1)
            self.edges[v, free] = new


class Shard:
    """The vectors of a shard with their ids, ready for queries."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, top: int):
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], np.ascontiguousarray(x[order])
        _, first, same = np.unique(x.view(np.dtype((np.void, x.itemsize * x.shape[1]))).ravel(), return_index=True, return_inverse=True)
        self.x, order = x[first].astype(np.float64), np.argsort(same, kind="stable")
        start = np.searchsorted(same[order], np.arange(len(first) + 1))
        # An id has a vector once. All copies of a vector score alike, so only the smallest ids can be among the nearest (one may be the query's own).
        self.ids = [ids[order[a : min(b, a + top + 1)]] for a, b in zip(start, start[1:])]
        self.top, self.graph = top, Graph(self.x)

    def answers(self, query_ids: np.ndarray, q: np.ndarray, width: int) -> Iterator[tuple[int, int, float]]:
        for i in range(0, len(q), TOGETHER):
            some = q[i : i + TOGETHER].astype(np.float64)
            found, _ = self.graph.search(np.hstack([some, np.zeros((len(some), 1))]).astype(np.float32), width, self.graph.products)
            for own, vector, near in zip(query_ids[i : i + TOGETHER].tolist(), some, found):
                best = self.ranked(own, vector, near[near >= 0])
                if len(best) < self.top:  # a few ids with many vectors fill the beam
                    best = self.ranked(own, vector, np.arange(len(self.x)))
                yield from ((own, v, s) for v, s in best)

    def ranked(self, own: int, vector: np.ndarray, near: np.ndarray) -> list[tuple[int, float]]:
        """The best ids other than ``own`` among the vertices ``near``, each with its highest score."""
        scores, best = (self.x[near] * vector).sum(axis=1), {}
        for s, v in sorted((-s, v) for s, at in zip(scores.tolist(), near.tolist()) for v in self.ids[at].tolist() if v != own):
            best.setdefault(v, -s)
            if len(best) == self.top:
                break
        return list(best.items())


def nearest(vectors: DataFrame, is_query, top: int = 20, width: int = 128, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``top`` nearest ids of each id for which ``is_query`` holds, not counting the id itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. A wider beam finds
    more of the true neighbours. Rows without a key, and vectors that are NULL, empty, all zero or hold a NULL or
    non-finite component, take no part. However often a key occurs, it is one query and takes one
    rank; with several vectors it is as near as the nearest of them. Only vectors of equal length are compared."""
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("v"), is_query.alias("q"))
    rows = written(rows.groupBy("id", "v").agg(F.max("q").alias("q")), "vectors")
    shards = max(1, math.ceil(rows.count() / SHARD))
    stored = rows.select(F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int").alias("shard"), F.size("v").alias("size"), F.lit(False).alias("asks"), "id", "v")
    asked = rows.where("q").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.size("v").alias("size"), F.lit(True).alias("asks"), "id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        current, shard = None, None
        for batch in batches:
            ids, asks, number, size = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "asks", "shard", "size"))
            components, starts = batch.column("v").flatten().to_numpy(), np.cumsum([0, *size.tolist()])
            changes = (np.diff(number) != 0) | (np.diff(size) != 0) | (asks[1:] != asks[:-1])
            cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                v = components[starts[a] : starts[b]].reshape(b - a, -1)
                if (number[a], size[a]) != current:
                    current, held, shard = (number[a], size[a]), [], None
                if not asks[a]:
                    held.append((ids[a:b], v))
                elif held:
                    if shard is None:
                        shard = Shard(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]), top)
                    found = list(shard.answers(ids[a:b], v, width))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = stored.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "size", "asks").mapInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
