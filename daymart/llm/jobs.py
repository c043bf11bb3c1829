"""One function per corpus job, taking ``(spark, input_dir)``: each applies an
operator of this package to a whole table of the folder and returns all of its result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from . import line_dedup, mixing, near_duplicates, neighbours, packing, quality, ranked_search, shards, token_matrix, toxicity, url_rules, warc


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures and verdict of every document; cutoffs learned from the labels."""
    docs = table(spark, input_dir, "documents").select("doc_id", "lang", "text")
    judged = quality.judged(docs, table(spark, input_dir, "labels"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", *quality.RULES)


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's shard and slot, in 16 contiguous shards of near-equal bytes."""
    placed = shards.byte_shards(table(spark, input_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Host and path rules; the longest that fits decides.
PREFIX_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))

#: Words in a host name that mark advertising, gambling, adult and spam sites.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = [url_rules.prefix_rule(*r) for r in PREFIX_RULES] + [url_rules.host_word_rule(w, "block") for w in BLOCKED_HOST_WORDS]
    judged = url_rules.judged(table(spark, input_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words the mix takes of each document and in which output shards they stand, sources weighing 5, 2 and 1 in turn."""
    mix = mixing.mixed(table(spark, input_dir, "documents"))
    shards = F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda run: run["shards"]))))
    return mix.select("doc_id", "size", "source_size", "target", "taken", shards.alias("shards"))


#: Tokens in a training sequence.
SEQUENCE = 4096


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file's path, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, input_dir, "documents"), vocabulary(), SEQUENCE)
    return packing.packed(pieces, SEQUENCE).drop("ids")


def training_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents as rows of a token matrix, 4096 ids wide."""
    return token_matrix.token_matrix(table(spark, input_dir, "documents"), vocabulary(), SEQUENCE)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's near-duplicate group: at least 80 percent of four-word shingles shared."""
    return near_duplicates.near_duplicates(table(spark, input_dir, "documents"), width=4, percent=80)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of three quarters of them."""
    docs = table(spark, input_dir, "documents").select("doc_id", "text")
    return toxicity.scored(docs, table(spark, input_dir, "labels")).drop("text")


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(table(spark, input_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and describe every record."""
    path = f"{ensure_checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    return warc.archived(table(spark, input_dir, "pages"), path)


def lines_kept(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of every document without the lines that at least five documents share."""
    kept = line_dedup.line_keeps(table(spark, input_dir, "documents").select("doc_id", "text"))
    text = line_dedup.kept_text(F.col("text"), F.col("keep"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"), "keep")


def best_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.best_documents(table(spark, input_dir, "documents"), table(spark, input_dir, "benchmark"))
