"""The mix does not depend on how documents are stored, and its shards hold what is taken. Rows are made up for the tests."""

import collections
import random

from pyspark.sql import functions as F

from daymart.llm import mixing, url_rules


def documents(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcde", k=rng.choice([0, 1, 9, 200]))), rng.choice(["web", "books", None])) for i in range(300)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None)], "doc_id long, text string, source string")


def test_the_same_rows_give_the_same_mix_however_they_are_stored(spark):
    docs = documents(spark)
    mixes = [collections.Counter((r["doc_id"], r["taken"], str(r["runs"])) for r in mixing.mixed(some, block=16).collect()) for some in (docs.coalesce(1), docs.repartition(7).orderBy(F.desc("doc_id")))]
    assert mixes[0] == mixes[1]


def test_every_block_taken_stands_in_as_many_shards_as_uses(spark):
    mix = mixing.mixed(documents(spark), block=16, per_shard=40).collect()
    runs = [(r, run) for r in mix for run in r["runs"]]
    assert all(len(run["shards"]) == run["uses"] for _, run in runs)
    assert all(r["taken"] == sum(run["length"] * run["uses"] for run in r["runs"]) for r in mix)
    shards = {s for _, run in runs for s in run["shards"]}
    assert len(shards) > 3 and shards == set(range(len(shards)))


def test_columns_named_as_inside_the_operators_stay(spark):
    docs = documents(spark).withColumns({"runs": F.lit("r"), "order": F.lit(1), "shards": F.lit(2), "hit": F.lit("h")})
    assert {r["runs"] for r in mixing.mixed_documents(docs, block=16).collect()} == {"r"}
    judged = url_rules.judged(docs.withColumn("url", F.lit("http://a.example.com/en/x")), [url_rules.prefix_rule("example.com/en/", "block")])
    assert {(r["hit"], r["verdict"]) for r in judged.collect()} == {("h", "block")}
