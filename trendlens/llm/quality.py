"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over the whole text.  Their responses are max-pooled
within overlapping chunks, the chunks' values are combined into their mean and
their maximum, and a logistic unit turns these into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.staging import utf8

FILTERS = 8
PAIRS = 3               # a filter spans this many pairs of bytes
SPAN = 2 * PAIRS
HALF = 256              # chunks are two halves long and start at every half
ROWS = 256              # halves whose responses are held at once


@dataclass
class Network:
    """Filter weights (position, byte, filter), and the logistic unit's."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float


def _padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each padded to whole halves, and where they
    start, counted in halves."""
    sizes = [-(-(len(t) + SPAN) // HALF) for t in texts]
    data = b"".join(t.ljust(size * HALF, b"\0") for t, size in zip(texts, sizes))
    return np.frombuffer(data + bytes(SPAN), dtype=np.uint8), np.cumsum([0, *sizes])


def _pooled(data: np.ndarray, net: Network, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Highest response of each filter in each half, and where it stands."""
    tables = [(net.filters[2 * i][:, None] + net.filters[2 * i + 1][None]).reshape(-1, FILTERS) for i in range(PAIRS)]
    count = len(data) // HALF
    best, at = np.empty((count, FILTERS), dtype=np.float32), np.empty((count, FILTERS), dtype=np.int64)
    for low in range(0, count, ROWS):
        high = min(low + ROWS, count)
        part = data[low * HALF:high * HALF + SPAN].astype(np.intp)
        pairs = part[:-1] * 256 + part[1:]
        width = (high - low) * HALF
        response = tables[0].take(pairs[:width], axis=0)
        for i in range(1, PAIRS):
            response += tables[i].take(pairs[2 * i:2 * i + width], axis=0)
        response = response.reshape(high - low, HALF, FILTERS)
        best[low:high] = response.max(axis=1)
        if places:
            at[low:high] = response.argmax(axis=1) + np.arange(low, high)[:, None] * HALF
    return best, at if places else None


def _chunks(best: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each half the response of the chunk that starts there, never below
    0, and the half it comes from; a text's last half has no successor."""
    after = np.minimum(np.arange(1, len(best) + 1), len(best) - 1)
    after[starts[1:] - 1] = starts[1:] - 1
    source = np.where(best >= best[after], np.arange(len(best))[:, None], after[:, None])
    return np.maximum(np.take_along_axis(best, source, axis=0), 0), source


def _summary(chunks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    mean = np.add.reduceat(chunks, starts[:-1], axis=0) / np.diff(starts)[:, None]
    return np.concatenate([mean, np.maximum.reduceat(chunks, starts[:-1], axis=0)], axis=1)


def probabilities(texts: list[bytes], net: Network) -> np.ndarray:
    """The network's probability of label 1 for each text."""
    if not texts:
        return np.zeros(0)
    data, starts = _padded(texts)
    summary = _summary(_chunks(_pooled(data, net)[0], starts)[0], starts)
    return 1 / (1 + np.exp(-np.clip(summary @ net.weights + net.bias, -50, 50).astype(np.float64)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02) -> Network:
    """Fit the network by Adam on the logistic loss."""
    draw = np.random.default_rng(7)
    net = Network(draw.normal(0, 0.3, (SPAN, 256, FILTERS)).astype(np.float32),
                  draw.normal(0, 0.3, 2 * FILTERS).astype(np.float32), 0.0)
    sizes = [net.filters.size, len(net.weights), 1]
    speed, power, step = np.zeros(sum(sizes)), np.zeros(sum(sizes)), 0
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for low in range(0, len(order), batch):
            own = order[low:low + batch]
            data, starts = _padded([texts[i] for i in own])
            best, at = _pooled(data, net, places=True)
            chunks, source = _chunks(best, starts)
            summary = _summary(chunks, starts)
            error = (1 / (1 + np.exp(-np.clip(summary @ net.weights + net.bias, -50, 50))) - labels[own]) / len(own)
            text = np.repeat(np.arange(len(own)), np.diff(starts))
            pull = error[text, None] * net.weights[:FILTERS] / np.diff(starts)[text, None]
            highest = chunks == summary[text, FILTERS:]
            pull = (pull + highest * error[text, None] * net.weights[FILTERS:]) * (chunks > 0)
            place = np.take_along_axis(at, source, axis=0)
            slope = np.stack([np.bincount((data[place + j].astype(np.int64) * FILTERS + np.arange(FILTERS)).ravel(),
                                          pull.ravel(), 256 * FILTERS) for j in range(SPAN)])
            slope = np.concatenate([slope.ravel(), summary.T @ error, [error.sum()]])
            step += 1
            speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope ** 2
            move = rate * speed / (1 - 0.9 ** step) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-7)
            filters, weights, bias = np.split(move, np.cumsum(sizes)[:-1])
            net = Network(net.filters - filters.reshape(net.filters.shape).astype(np.float32),
                          net.weights - weights.astype(np.float32), float(net.bias - bias[0]))
    return net


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 800, longest: int = 50_000) -> Network | None:
    """Learn from ``labels`` (doc_id, quality 0/1) of ``docs``.

    Of each label at most ``per_label`` texts of at most ``longest``
    characters are used, whole, picked by a hash of their id.  None without
    texts of both labels.
    """
    known = docs.where(F.length("text") <= longest).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    given = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"))
    sample = []
    for label in (0, 1):
        # More ids than texts are taken, since some have no text of that length.
        ids = given.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id")).limit(2 * per_label)
        sample += [(row["text"].encode(), label) for row in known.join(F.broadcast(ids), "doc_id").orderBy(
            F.xxhash64("doc_id")).select("text").limit(per_label).toLocalIterator()]
    found = np.array([label for _, label in sample], dtype=np.float32)
    return train([text for text, _ in sample], found) if len(set(found)) == 2 else None


def score(docs: DataFrame, net: Network | None) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text).

    ``score`` is the probability of label 1, ``predicted`` is 1 from 0.5 on.
    Null counts as an empty text, which is scored like any other; without a
    network every score is 0.5.  Repeated rows are each returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches):
        import pyarrow as pa

        for batch, texts in utf8(batches):
            found = probabilities(texts, shared.value) if shared.value else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, score double, predicted int")
