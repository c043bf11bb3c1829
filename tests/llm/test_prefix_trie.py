"""The trie of conversations against brute force, on turns made up for the tests."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from daymart.llm import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(conversations):
    """Id to list of (role, text), to the rows of the trie."""
    members = collections.defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    below = collections.defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    children = collections.Counter(node[:-1] for node in members if node)
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        leaves = sum(not children[x] for x in below[node])
        saved = sum((len(members[x]) - 1) * len(WORD.findall(x[-1][1])) for x in below[node] if x)
        parent = members[node[:-1]][0] if node else None
        out.append((convs[0], len(node), parent, len(convs), children[node], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def nodes(spark, conversations):
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None) for c in conversations] + [(None, 1, "user", "of no conversation")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, position int, role string, text string").withColumns({"turns": F.lit(1), "key": F.lit("x")})
    return sorted((tuple(r) for r in prefix_trie.prefix_nodes(df).collect()), key=repr)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    turns = [(role, text) for role in ("user", "", "assistant") for text in ("hi there", "", "a b c", "one\ttwo", "é")]
    made = {i: rng.choices(turns[:6], k=rng.randint(0, 5)) for i in range(300)}
    made |= {1000 + i: [turns[0], turns[7]] for i in range(150)}  # copies
    made[2000] = rng.choices(turns, k=400)
    made[2001] = made[2000][:399] + [turns[9]]
    return made


@pytest.mark.parametrize("shards, merged, piece", [(1, 64, 1000), (13, 64, 7), (29, 3, 2)])
def test_equals_brute_force_however_it_is_sharded(spark, conversations, monkeypatch, shards, merged, piece):
    monkeypatch.setattr(prefix_trie, "MERGED", merged)
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        assert nodes(spark, conversations) == brute_force(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_few_or_no_conversations(spark):
    assert nodes(spark, {}) == []
    assert nodes(spark, {7: []}) == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]


def test_median_insertion_keeps_siblings_balanced():
    tree = prefix_trie.TernaryTree()
    for i in prefix_trie.medians(1023):
        tree.insert([i])

    def height(node):
        return 1 + max(height(tree.lower[node]), height(tree.higher[node])) if node else 0

    assert height(tree.below[0]) == 10
