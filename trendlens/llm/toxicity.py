"""Toxicity severity by cumulative-link ordinal regression.

Features are the words of a text and the starts of its words, so that forms of
an insult that were never labelled still count.  One weight per feature is
shared by all thresholds between the ordered grades.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.staging import staged, utf8

WORD = re.compile(r"[^\W\d_]+")
STARTS = (4, 5, 6)      # lengths of the word starts that are features
GRADES = 4              # none, and three thirds of the toxic texts
REJECTED_FROM = 0.5     # expected grade from which a text is toxic
CHANCE = 7              # features that may pass for markers by chance


@dataclass
class Severity:
    """A fitted model: feature weights and ascending thresholds."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def of(self, text: str, known: dict[str, float]) -> float:
        """Expected grade; ``known`` keeps the weights of words seen before."""
        if not len(self.thresholds):
            return 0.0
        total = 0.0
        for word in set(WORD.findall(text.lower())):
            if word not in known:
                known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
            total += known[word]
        return float((1 / (1 + np.exp(np.clip(self.thresholds - total, -50, 50)))).sum())


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in STARTS if len(word) > n)]


def _found(text: str) -> set[str]:
    return {f for word in set(WORD.findall(text.lower())) for f in features(word)}


def _count_features(batches):
    """Features of the labelled texts with the toxic and clean texts that have them."""
    import pyarrow as pa

    for batch, texts in utf8(batches):
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(texts, batch.column("toxic").to_pylist()):
            counts[toxic].update(_found(text.decode()))
        for toxic, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array([n * toxic for n in found.values()], pa.int64()),
                 pa.array([n * (1 - toxic) for n in found.values()], pa.int64())], names=["feature", "toxic", "clean"])


def _markers(sample: DataFrame, limit: int) -> list[str]:
    """The features that speak most for toxic texts, ``limit`` at most.

    A feature qualifies if it is ten times as frequent in toxic texts as in
    clean ones, and not by chance, given how many features are looked at.
    """
    size = {bool(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return []
    base = size[True] / sum(size.values())
    counts = staged(sample.mapInArrow(_count_features, "feature string, toxic bigint, clean bigint")
                    .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                    .where(F.col("toxic") + F.col("clean") >= 3), "features")
    seen = F.col("toxic") + F.col("clean")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / (seen * base))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - base)))).otherwise(0))
    frequent = F.col("toxic") / size[True] > 10 * F.col("clean") / size[False]
    best = counts.where(frequent & (evidence > float(np.log(max(counts.count() / CHANCE, 1))))
                        ).orderBy(evidence.desc(), "feature").limit(limit)
    return [row["feature"] for row in best.collect()]


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int,
                steps: int = 400, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a proportional-odds model.

    ``rows`` and ``columns`` list the ones of a sparse 0/1 matrix with
    ``width`` columns; ``grades`` are 0, 1, ... for each row of it.
    """
    top = int(grades.max())
    # Thresholds stay in order as sums of positive steps.
    state = np.concatenate([np.zeros(width), [2.0], np.zeros(top - 1)])
    speed, size = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, raw = state[:width], state[width:]
        cuts = np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))
        score = np.bincount(rows, weights[columns], len(grades))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        below, above = (1 / (1 + np.exp(np.clip(score - edges[grades + i], -500, 500))) for i in (0, 1))
        chance = np.maximum(above - below, 1e-12)
        slope = 1 - above - below       # of the log chance against the thresholds, together
        pull = np.zeros(top + 2)
        np.add.at(pull, grades + 1, above * (1 - above) / chance)
        np.add.at(pull, grades, -below * (1 - below) / chance)
        pull = pull[1:-1]
        chain = np.array([pull[i:].sum() for i in range(top)]) * np.concatenate([[1.0], np.exp(raw[1:])])
        slopes = np.concatenate([np.bincount(columns, -slope[rows], width), chain]) / len(grades)
        slopes[:width] -= decay * weights
        speed, size = 0.9 * speed + 0.1 * slopes, 0.99 * size + 0.01 * slopes ** 2
        state = state + 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    raw = state[width:]
    return state[:width], np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, marker_limit: int = 4_000) -> Severity:
    """Learn severity from ``labels`` (doc_id, toxic 0/1) of ``docs``.

    At most ``sample_rows`` labelled rows are used, picked by a hash of their
    id; equal texts count once.  Toxic texts are graded by how many markers
    they have, in thirds.  Without labelled texts of both kinds the
    model gives every text severity 0.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    sample = staged(texts.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")),
                    "labelled")
    index = {feature: i for i, feature in enumerate(_markers(sample, marker_limit))}
    if not index:
        return Severity({}, np.zeros(0))

    def marked(batches):
        import pyarrow as pa

        for batch, texts in utf8(batches):
            words = [set(WORD.findall(t.decode().lower())) for t in texts]
            found = [sorted({index[f] for w in own for f in features(w) if f in index}) for own in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "found"])

    rows = sample.mapInArrow(marked, "toxic int, found array<int>").toPandas()
    toxic, sizes = rows["toxic"].to_numpy(), rows["found"].map(len).to_numpy()
    thirds = np.quantile(sizes[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    grades = np.where(toxic == 1, 1 + np.searchsorted(thirds, sizes, side="left"), 0)
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(rows)), sizes),
                                      np.concatenate(rows["found"].to_numpy()).astype(np.int64), grades, len(index))
    return Severity({f: float(weights[i]) for f, i in index.items()}, thresholds)


def severity(model: Severity, text: Column) -> Column:
    """The expected grade of ``text``; null counts as empty."""
    def of(texts: pd.Series) -> pd.Series:
        known: dict[str, float] = {}
        found = []
        for text in texts:
            if len(known) >= 1 << 17:   # bounds the memory of a task
                known.clear()
            found.append(model.of(text or "", known))
        return pd.Series(found, dtype="float64")

    return F.pandas_udf(of, "double")(text.cast("string"))


def score(docs: DataFrame, model: Severity, rejected_from: float = REJECTED_FROM) -> DataFrame:
    """(doc_id, severity, toxic) for every row of ``docs`` (doc_id, text).

    ``severity`` is the expected grade, from 0 to the highest grade; ``toxic``
    is true from ``rejected_from`` on.  Null and empty texts are scored as
    texts without features.  Repeated rows are each returned.
    """
    return docs.select(F.col("doc_id").cast("bigint"), severity(model, F.col("text")).alias("severity")).withColumn(
        "toxic", F.col("severity") >= rejected_from)
