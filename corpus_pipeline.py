"""From a folder of corpus tables to token ids for training.

Each stage takes the documents that the one before it returned and returns
those that go on, with the columns of the documents table; the last returns the
token ids.  ``run`` stores every stage's result in the shared folder before
the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import byte_bpe, exact_dedup, mixing, queries, simhash, toxicity
from trendlens.llm.staging import staged
from trendlens.sources.tables import read_table


def _kept(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``; a missing id matches
    a missing id."""
    name = "kept_id"
    while name in map(str.lower, docs.columns):
        name += "_"
    ids = kept.select(F.col("doc_id").alias(name)).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.severity(model, F.col("text")) < toxicity.REJECTED_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts.  Rows that repeat a
    whole document are one row afterwards."""
    kept = exact_dedup.exact_duplicates(docs).where("kept")
    return _kept(docs, kept).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and those
    without a group."""
    groups = simhash.near_duplicates(docs)
    return _kept(docs, groups.where("component_id is null or doc_id is null or doc_id = component_id"))


def to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of domains below their target weight and thin out
    those above it; the number of words stays about the same."""
    return mixing.repeated(docs, queries.domain_mix(docs, read_table(spark, sf_dir, "labels")))


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and the text that they
    decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("bytes").cast("string").alias("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("domain weights", to_target_weights),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
