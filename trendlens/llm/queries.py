"""Ready-made jobs over a folder of corpus tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (alignment, byte_bpe, exact_dedup, language, licenses, manifest, mixing,
                           neighbours, quality, sequences, simhash, toxicity, vocabularies)
from trendlens.sources.tables import read_table

# Share of the words that each domain should have in the training mix.
DOMAIN_WEIGHTS = {"en": 0.60, "de": 0.15, "fr": 0.15, "es": 0.08, "low": 0.02}
# Texts of scarce domains appear up to this often; beyond it, models learn them by heart.
HIGHEST_RATE = 10.0


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by SimHash: 4-word shingles, at most 4 bits apart."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=4, max_distance=4)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, decode the
    ids again, and give digests of both: doc_id, n_tokens, ids_sha256 (ids in
    decimal, joined by spaces), decoded_sha256."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.encode(read_table(spark, root, "documents"), ranks)
    return byte_bpe.decode(coded, ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every document, learnt from the labels table."""
    docs = read_table(spark, root, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read_table(spark, root, "labels")))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside one third of
    the documents, which is marked as held out."""
    docs, held_out = read_table(spark, root, "documents"), _held_out(3, 1)
    net = quality.fit(docs, read_table(spark, root, "labels").where(~held_out))
    return quality.score(docs, net).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents outside
    one quarter of the documents, which is marked as held out."""
    docs, held_out = read_table(spark, root, "documents"), _held_out(4, 2)
    return language.identify(docs, language.fit(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors for every vector whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10, factor=1.1)


def stated_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every known licence or licence notice that a document states."""
    return licenses.scan(read_table(spark, root, "documents"))


def domain_mix(docs: DataFrame, labels: DataFrame) -> mixing.Mix | None:
    """Mix ``docs`` to DOMAIN_WEIGHTS: a text's domain is its language, or
    "low" if the labels call its quality low.  The mix has as many words as
    ``docs``."""
    domains = docs.where("lang is not null").select("doc_id", "lang").join(labels, "doc_id").where(
        "quality is not null").select("doc_id", F.when(F.col("quality") == 0, "low").otherwise(
            F.col("lang")).alias("domain"))
    return mixing.fit(docs, domains, DOMAIN_WEIGHTS, highest_rate=HIGHEST_RATE)


def domain_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often every document should appear for DOMAIN_WEIGHTS to hold."""
    docs = read_table(spark, root, "documents")
    return mixing.mixed(docs, domain_mix(docs, read_table(spark, root, "labels")))


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents, and what it says of a copy in which every
    fifth document's text has lost its capitals."""
    docs, capitals = read_table(spark, root, "documents"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaf = manifest.row_digest(*columns, F.col("text"))
    copied = manifest.row_digest(*columns, F.translate("text", capitals, capitals.lower()))
    return manifest.prove(docs.select("doc_id", "source", leaf.alias("leaf"),
                                      F.when(changed, copied).otherwise(leaf).alias("claimed")))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1,024 tokens, each document ended by token 2."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = vocabularies.read_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    return sequences.pack(sequences.pieces(read_table(spark, root, "documents"), vocabulary, end_id=2, length=1024), 1024)


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the 50k byte-level and the 32k piece vocabulary
    correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        tokenizers = alignment.Tokenizers(vocabularies.read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), file.read())
    return alignment.align(read_table(spark, root, "documents"), tokenizers)
