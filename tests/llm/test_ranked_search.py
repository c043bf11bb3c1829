"""Ranked search against brute force, on small rows made up for the tests."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from daymart.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, queries, k):
    counts = [(doc, collections.Counter(terms(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    out = []
    wanted = collections.defaultdict(set)
    for query, text in queries:
        wanted[query].update(terms(text))
    for query, words in wanted.items():
        scored = []
        for doc, c in counts:
            size = 100 - 50 + (50 * c.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * size)) for t in words if c[t])
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(query, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def found(spark, docs, queries, k):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumns({"doc": F.lit("x"), "n": F.lit(1), "score": F.lit("")})  # names used inside
    items = spark.createDataFrame(queries, "item_id long, text string").withColumn("rank", F.lit(0))
    return sorted((tuple(r) for r in ranked_search.best_documents(df, items, k).collect()), key=repr)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Straße", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    made = [(i, rng.choice([" ", ", ", "_"]).join(rng.choices(words, weights, k=rng.randint(1, 60)))) for i in range(400)]
    return [*made, (500, None), (501, ""), (502, "?! _"), (None, made[5][1]), *((600 + i, "W1 w2 w3") for i in range(90)), (503, "w0 " * 20_000)]


@pytest.mark.parametrize("shard, first", [(8192, 64), (50, 2), (7, 1)])
def test_equals_brute_force(spark, docs, monkeypatch, shard, first):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first)
    queries = [(1, "w1 W2 w3 w3"), (2, "é w40 nowhere"), (3, None), (4, "w0"), (5, " ".join(f"w{i}" for i in range(60))), (None, "x1"), (7, "straße"), (7, "w50"), (8, "nowhere")]
    assert found(spark, docs, queries, 20) == brute_force(docs, queries, 20)


def test_queries_searched_in_blocks_find_the_same(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS", 3)
    queries = [(i, f"w{i} w{i + 1}") for i in range(4)]
    assert len(list(ranked_search.in_blocks(queries))) > 1
    assert found(spark, docs, queries, 5) == brute_force(docs, queries, 5)


def test_reading_stops_early(docs):
    """With a clear winner the search must not meet every document."""
    import numpy as np
    import pyarrow as pa

    n = 5000
    times = np.r_[50, np.ones(n - 1, int)]
    batch = pa.record_batch({"doc": pa.array(range(n)), "n": pa.array([60] * n), "terms": pa.array([[0]] * n), "times": pa.array([[t] for t in times.tolist()])})
    shard = ranked_search.Shard(batch, np.array([700]), n, 60 * n)
    ids, scores = shard.best(np.array([0]), 1, np.zeros(0, np.int64))
    assert len(ids) < 200 and ids[scores.argmax()] == 0


def test_empty_tables(spark, docs):
    assert found(spark, [], [(1, "w1")], 5) == [] and found(spark, docs, [], 5) == []
