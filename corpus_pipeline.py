"""From raw documents to packed training sequences.

Five stages, each over everything that the one before it kept: toxic documents
go, then those that fail the quality rules, then all but one of each group of near duplicates;
what is left is mixed to the sources' target weights and packed into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm import mixing, near_duplicates, packing, quality, toxicity
from daymart.llm.common import stored
from daymart.llm.jobs import SEQUENCE, table, vocabulary


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic."""
    return toxicity.scored(docs, table(spark, sf_dir, "labels")).where("predicted = 0").select(*docs.columns)


def without_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.judged(docs, table(spark, sf_dir, "labels")).where("kept").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicates(numbered, width=5, percent=80, key="__row")
    return numbered.join(groups.where("kept").select("__row"), "__row", "left_semi").select(*docs.columns)


def to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until their sources stand at their target weights."""
    return mixing.mixed_documents(docs, block=2048).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def to_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences: a sequence is the ``ids`` of its rows by ``offset``."""
    return packing.packed(packing.token_pieces(docs, vocabulary(), SEQUENCE), SEQUENCE)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_poor),
    ("near duplicates", without_copies),
    ("mixing", to_target_weights),
    ("packing", to_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
