"""The corpus operators against brute force, round trips and held-out labels, on small rows made up for the tests."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daymart.llm import mixing, near_duplicates, neighbours, packing, quality, shards, token_matrix, toxicity, url_rules, warc
from daymart.llm.common import stored
from daymart.llm.jobs import PREFIX_RULES, SEQUENCE, vocabulary
from daymart.llm.tokens import WordIds

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, extra string"


def made_up_text(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """NULLs, blanks, repeats, very long and nearly equal texts."""
    rng = random.Random(1)
    long = made_up_text(rng, 9000)
    base = made_up_text(rng, 200).split()
    near = []
    for k in range(12):
        changed = list(base)
        for _ in range(k):
            changed[rng.randrange(200)] = "new" + str(rng.randrange(10**6))
        near.append(" ".join(changed))
    texts = [None, "", " \n\t", "one", "A b c", "a B C", long, long, "x # y\nx # y\n\nline | two\nx # y", *near, *(made_up_text(rng, rng.randint(1, 80)) for _ in range(60))]
    made = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "e") for i, t in enumerate(texts)]
    return [*made, made[6], (None, "no key", "en", "s1", "e")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_measures_match_brute_force(spark, docs, rows):
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 0), (2, None, 1)], "doc_id long, quality int, toxic int")
    clashing = docs.withColumn("n_words", F.lit("old"))
    found = {r["doc_id"]: r for r in quality.judged(clashing, labels).collect()}
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        seen = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[key][m] for m in quality.MEASURES) == expected
        assert found[key]["kept"] == (not found[key]["base_failed"])  # three labels certify nothing


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (50, 700, 20000) for k in (0, 1, n // 300, n // 150)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for r in got:
        logs = [math.lgamma(r["n"] + 1) - math.lgamma(j + 1) - math.lgamma(r["n"] - j + 1) + j * math.log(0.01) + (r["n"] - j) * math.log(0.99) for j in range(r["k"] + 1)]
        assert r["p"] == (pytest.approx(sum(map(math.exp, logs)), rel=1e-9) if r["k"] < r["n"] * 0.01 else 1.0)


def test_cutoffs_reject_marked_up_texts_and_few_good_ones(spark):
    # Made-up labelled texts: bad ones are full of symbols.
    rng = random.Random(2)
    made = [(i, made_up_text(rng, 30).replace(" ", "*** " if i % 5 == 0 else " "), "en") for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i, *_ in made], "doc_id long, quality int, toxic int")
    judged = quality.judged(spark.createDataFrame(made, "doc_id long, text string, lang string"), labels).select("doc_id", "kept").collect()
    assert all(r["kept"] == (r["doc_id"] % 5 > 0) for r in judged)


def test_near_duplicates_match_all_pairs(docs, rows):
    for width in (4, 5):
        sets = {}
        for key, text, *_ in rows:
            words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
            sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        group = {k: k for k in sets}
        keys = [k for k in sets if k is not None]
        for _ in keys:
            before = dict(group)
            for a in keys:
                for b in keys:
                    if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
            if group == before:
                break
        found = near_duplicates.near_duplicates(docs, width=width).collect()
        assert len(found) == len(rows)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_toxic_words_are_found_in_held_out_and_disguised_texts(spark):
    # Made-up texts; "blorgit" stands for an insult.
    rng = random.Random(3)
    made = []
    for i in range(600):
        words = made_up_text(rng, 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["blorgit", "blorgit.", "Blorgit"])
        made.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in made], "doc_id long, toxic int")
    extra = [(1000, "well you blor-git there"), (1001, "what a bloorgit this is"), (1002, None), (1003, "")]
    found = {r["doc_id"]: r for r in toxicity.scored(spark.createDataFrame(made + extra, "doc_id long, text string"), labels).collect()}
    held = [i for i, _ in made if found[i]["held_out"]]
    assert held and np.mean([found[i]["predicted"] == (i % 4 == 0) for i in held]) > 0.97
    assert [found[i]["predicted"] for i in (1000, 1001, 1002, 1003)] == [1, 1, 0, 0]


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[100:400] = x[100]  # many copies of one vector
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0, top=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    hits = 0
    for q in range(0, 3000, 100):
        scores = x.astype(float) @ x[q].astype(float)
        best = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))).tolist() if i != q][:10]
        hits += len(set(best) & set(found[q]))
    assert len(found) == 30 and hits / 300 >= 0.9


def test_repeated_ids_are_one_query_and_take_one_rank(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    near = [(300, (3 * x[0] + rng.normal(size=8) / 100).tolist()) for _ in range(200)]  # one id with many vectors near the query
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows + rows[:1] * 3 + rows[1:2] * 50 + near, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") == 0, top=20).orderBy("rank").collect()
    scores = x.astype(float) @ x[0].astype(float)
    assert [r["rank"] for r in found] == list(range(1, 21))
    assert [r["vec_id"] for r in found] == [300, *[i for i in np.argsort(-scores).tolist() if i][:19]]


def test_a_very_long_vector_leaves_the_others_in_reach():
    x = np.random.default_rng(7).normal(size=(3000, 16))
    x[5] *= 10_000
    shard, hits = neighbours.Shard(np.arange(3000), x.astype(np.float32), 20), 0
    for q in range(100, 200):
        best = [i for i in np.argsort(-(x @ x[q])).tolist() if i != q][:20]
        hits += len(set(best) & {v for _, v, _ in shard.answers(np.array([q]), x[q : q + 1].astype(np.float32), 128)})
    assert hits / 2000 >= 0.95


def test_shards_are_contiguous_and_balanced(docs, rows):
    placed = shards.byte_shards(docs, 5).collect()
    sizes = collections.Counter()
    slots = collections.defaultdict(set)
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].add(r["slot"])
    assert sum(sizes.values()) == sum(len((r[1] or "").encode()) + 1 for r in rows)
    assert all(s == set(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(rows)


def test_url_rules(spark):
    cases = {
        "http://www.example.com/en/1": ("www.example.com/en/", "allow"), "https://A.Example.com/en/x?q": ("example.com/en/", "block"),
        "http://b.com/": ("com/", "allow"), "http://b.com": (None, "allow"), "http://x.net/es/1": ("net/es/", "block"),
        "http://x.net/est/": (None, "allow"), "http://big-casino.org/": (None, "block"), "http://casinos.org/": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow"),
    }
    rules = [url_rules.prefix_rule(*r) for r in PREFIX_RULES] + [url_rules.host_word_rule("casino", "block")]
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, rule string")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judged(pages, rules).collect()} == cases


def test_mix_meets_targets_and_caps(docs, rows):
    mix = mixing.mixed(docs, block=16, keep=("doc_id", "source")).collect()
    assert len(mix) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in mix)
    taken, target = collections.Counter(), {}
    for r in mix:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in mix))
    copies = mixing.mixed_documents(docs, block=16)
    assert copies.columns == docs.columns
    assert copies.select(F.sum(F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")))).first()[0] == sum(taken.values())


def test_small_sources_are_met_in_total(spark):
    made = spark.createDataFrame([(i, "w " * n, f"s{i:04}") for n, ids in ((150, range(300)), (1, range(300, 600))) for i in ids], "doc_id long, text string, source string")
    mix = mixing.mixed(made, block=2048, keep=("doc_id",)).collect()
    assert all(r["taken"] <= 3 * r["size"] for r in mix)
    for size in (150, 1):
        for weight in range(3):
            some = [r for r in mix if r["size"] == size and r["doc_id"] % 3 == weight]
            assert sum(r["taken"] for r in some) == pytest.approx(sum(r["target"] for r in some), rel=0.05, abs=2)
    assert all(r["taken"] for r in mix if r["size"] == 150)


def test_packing_and_matrix_give_back_every_token(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary())
    whole = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t, *_ in rows}
    matrix = token_matrix.token_matrix(docs, vocabulary(), width=512).collect()
    back = collections.defaultdict(dict)
    for r in matrix:
        ids, positions, ends = np.frombuffer(r["input_ids"], "<u2"), np.frombuffer(r["position_ids"], "<u2"), r["cu_seqlens"]
        for a, b, key, start in zip(ends, ends[1:], r["doc_ids"], r["doc_starts"]):
            assert positions[a:b].tolist() == list(range(b - a))
            back[key][start] = ids[a:b].tolist()
    assert {k: sum((p[s] for s in sorted(p)), []) for k, p in back.items()} == whole
    placed = packing.packed(packing.token_pieces(docs, vocabulary(), 512), 512, per_group=40).collect()
    used = collections.defaultdict(list)
    for r in placed:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    assert len(used) <= packing.least_rows(np.array([r["length"] for r in placed]), 512) + 1


def test_a_full_word_table_keeps_words_that_come_up_again():
    table = WordIds(vocabulary(), remembered=8)
    texts = ["the cat sat", "the dog sat", "all birds sing", "two fish swim", "the cat and the dog"]
    for text in texts:
        ids = np.frombuffer(table.of([text.encode()])[0], "<u4").tolist()
        assert ids == table.tokenizer.encode(text, add_special_tokens=False).ids and len(table) <= 8
        if text == texts[3]:
            assert b"the" in table and b"sat" in table and b"cat" not in table


def test_words_are_tokenized_once_and_apart_from_their_punctuation():
    table, asked = WordIds(vocabulary()), []
    encoded = table.encoded
    table.encoded = lambda texts: asked.extend(texts) or encoded(texts)
    # Made-up words, with punctuation and white space at either end.
    texts = [" Frobs!!! frobs!!!", None, "", "\tgrobs... frobs!!! 'tis\n", "l'été?! ΣΑΣ, x9"]
    for text, ids in zip(texts, table.of([t and t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == table.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert sorted(t for t in asked if t) == sorted(["!!!", "...", ",", "'tis", "l'été?!", "x9"])


def test_sequences_hold_the_tokens_of_repeated_and_cut_documents(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary())
    mix = stored(mixing.mixed_documents(docs, block=16), "mix")
    expected = collections.Counter()
    for r in mix.collect():
        ids = [*tokenizer.encode(r["text"], add_special_tokens=False).ids, 1]
        expected.update(tuple(ids[i : i + SEQUENCE]) for i in range(0, len(ids), SEQUENCE))
    sequences = collections.defaultdict(list)
    for r in corpus_pipeline.to_sequences(spark, mix, "").collect():
        sequences[r["sequence_id"]].append((r["offset"], tuple(np.frombuffer(r["ids"], "<u2").tolist())))
    assert collections.Counter(ids for pieces in sequences.values() for _, ids in pieces) == expected
    for pieces in sequences.values():
        ends = np.cumsum([0, *(len(ids) for _, ids in sorted(pieces))])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= SEQUENCE


def test_archives_round_trip(spark):
    # Made-up pages, one quoting an archive and one longer than a segment.
    html = ["<p>a</p>", "<p>a</p>", None, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "é" * 90000, "<b>"]
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.archived(pages, os.path.join(tempfile.mkdtemp(prefix="daymart-warc-"), "a")).collect()}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
    assert [(found[i]["record_type"], found[i]["refers_to"]) for i in (0, 1)] == [("revisit", 1), ("response", None)]


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.judged(nothing, labels).count() == near_duplicates.near_duplicates(nothing).count() == 0
    assert toxicity.scored(nothing, labels).count() == shards.byte_shards(nothing).count() == mixing.mixed(nothing).count() == 0
    assert packing.packed(packing.token_pieces(nothing, vocabulary(), 64), 64).count() == token_matrix.token_matrix(nothing, vocabulary()).count() == 0
