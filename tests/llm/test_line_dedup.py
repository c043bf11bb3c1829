"""Repeated lines against brute force, on small rows made up for the tests."""

import collections
import random
import string

import pytest

from daymart.llm import line_dedup
from pyspark.sql import functions as F

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, least_chars, least_docs):
    """(id, text) to (number of lines, number dropped, what is left)."""
    keys = lambda text: [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in (text or "").split("\n")]
    holders = collections.defaultdict(set)
    for doc, text in rows:
        for key in keys(text):
            holders[key].add(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        keep = [line for line, k in zip(lines, keys(text)) if len(k) < least_chars or len(holders[k]) < least_docs or max(holders[k]) == (-1 if doc is None else doc)]
        out.append((doc, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return sorted(out, key=repr)


def deduplicated(spark, rows, **limits):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs = docs.withColumns({"doc": F.lit("x"), "h": F.lit(1), "keep": F.lit(0), "pos": F.lit(None)})  # names that the operator uses inside
    kept = line_dedup.line_keeps(docs, **limits)
    out = kept.select("doc_id", "n_lines", "n_dropped", line_dedup.kept_text(F.col("text"), F.col("keep"))).collect()
    return sorted((tuple(r) for r in out), key=repr)


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_equals_brute_force_however_many_hashes_are_counted_apart(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", max(common, 1))
    rng = random.Random(common)
    pool = ["Shared notice", "  shared NOTICE\t", "menu É", "menu é", "MENU É ", "", " ", "short", *(f"line {i}" for i in range(12))]
    rows = [(i if i % 7 else None, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(80)]
    rows += [(900, None), (901, ""), (902, "\n\n"), (3, rows[3][1]), (3, "other text of one id\nmenu é"), (903, "\n".join(["shared notice"] * 500))]
    assert deduplicated(spark, rows, least_chars=5, least_docs=4) == brute_force(rows, 5, 4)


def test_only_long_lines_of_five_documents_go_and_the_last_one_keeps_them(spark):
    line = "a" * 40
    rows = [(i, f"{line}\nown {i}\n {line.upper()} ") for i in range(5)] + [(i, "b" * 40) for i in range(10, 14)] + [(i, "é" * 39) for i in range(20, 30)]
    left = {r[0]: r for r in deduplicated(spark, rows)}
    assert [left[i][1:] for i in range(4)] == [(3, 2, f"own {i}") for i in range(4)]
    assert left[4][2] == 0 and all(left[i][2] == 0 for i in (*range(10, 14), *range(20, 30)))


def test_an_empty_table_gives_an_empty_result(spark):
    assert deduplicated(spark, []) == []


def test_runs_are_compressed(spark):
    runs = spark.range(1).select(line_dedup.runs_kept(F.array(*map(F.lit, (0, 3, 4, 9))), F.lit(10))).first()[0]
    assert [tuple(r) for r in runs] == [(1, 2), (5, 4)]
