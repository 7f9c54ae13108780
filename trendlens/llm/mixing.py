"""Mix a corpus to target weights per domain, with soft membership.

A classifier learnt from a labelled table gives every text its probability for
each domain.  Projected-gradient least squares then finds how often each text
should appear for the expected words per domain to match the targets.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.language import ROWS, SLOTS, presence
from trendlens.llm.staging import staged


@dataclass
class Mix:
    """Domains, a softmax classifier over byte n-grams, and the steps that
    lead every text from rate 1 to its final rate."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray
    highest_rate: float
    steps: list[list[float]] = field(default_factory=list)

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        parts = [presence(texts[i:i + ROWS]) @ self.weights + self.bias for i in range(0, len(texts), ROWS)]
        return _softmax(np.concatenate(parts)) if parts else np.zeros((0, len(self.domains)))


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train_classifier(texts: list[bytes], labels: np.ndarray, prior: np.ndarray,
                     steps: int = 120, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of softmax regression.  ``prior`` is each label's
    share of the corpus, which the sample need not keep."""
    grams = np.concatenate([presence(texts[i:i + ROWS]) for i in range(0, len(texts), ROWS)])
    wanted = np.eye(len(prior), dtype=np.float32)[labels]
    weights, speed, power = (np.zeros((SLOTS, len(prior)), dtype=np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = grams.T @ (_softmax(grams @ weights) - wanted) / len(texts) + 1e-5 * weights
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope ** 2
        weights = weights - rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-6)
    return weights.astype(np.float32), np.log(prior / np.maximum(wanted.mean(axis=0), 1e-9))


def _classifier(docs: DataFrame, labels: DataFrame, per_domain: int, longest: int, highest_rate: float) -> Mix | None:
    shares = {r["domain"]: r["count"] for r in labels.groupBy("domain").count().orderBy("domain").collect()}
    if not shares:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    limit = F.create_map(*[F.lit(x) for d, n in shares.items() for x in (d, per_domain / n)])
    chosen = labels.where(draw < limit[F.col("domain")])
    texts = docs.where(F.length("text") <= longest).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sample = [(r["text"].encode(), r["domain"]) for r in texts.join(F.broadcast(chosen), "doc_id").collect()]
    domains = sorted({domain for _, domain in sample})
    if not domains:
        return None
    prior = np.array([shares[d] for d in domains], dtype=float)
    found = np.array([domains.index(domain) for _, domain in sample])
    return Mix(domains, *train_classifier([text for text, _ in sample], found, prior / prior.sum()), highest_rate)


def membership(mix: Mix, text: Column) -> Column:
    """The probability of each domain, in their order; null counts as empty."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(mix.posteriors([(t or "").encode() for t in texts]).astype(np.float64)))

    return F.pandas_udf(of, "array<double>")(text.cast("string"))


def rate(mix: Mix, member: Column) -> Column:
    """How often a text with these probabilities should appear."""
    steps = F.array(*[F.array(*map(F.lit, step)) for step in mix.steps]) if mix.steps else F.expr(
        "cast(array() as array<array<double>>)")
    return F.aggregate(steps, F.lit(1.0), lambda so_far, step: F.greatest(F.lit(0.0), F.least(
        F.lit(float(mix.highest_rate)),
        so_far - F.aggregate(F.zip_with(member, step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b))))


def text_rate(mix: Mix, text: Column) -> Column:
    """``rate`` of a text, in one step; null counts as empty."""
    def of(texts: pd.Series) -> pd.Series:
        member = mix.posteriors([(t or "").encode() for t in texts])
        rates = np.ones(len(texts))
        for step in mix.steps:
            rates = np.clip(rates - member @ step, 0, mix.highest_rate)
        return pd.Series(rates)

    return F.pandas_udf(of, "double")(text.cast("string"))


def _goal(held: np.ndarray, weights: np.ndarray, total: float | None, highest_rate: float) -> np.ndarray:
    """Words to aim for in each domain.

    ``held`` are those that the corpus has; a weight of NaN stands for a
    domain's own share of them.  What a domain lacks even at the highest rate
    goes to the others by their weights, so that the total stays.
    """
    own = held / max(held.sum(), 1)
    stated = ~np.isnan(weights)
    weights = np.where(stated, weights / np.nansum(weights) * own[stated].sum(), own)
    if total is None and highest_rate <= 1:
        return weights * (held[weights > 0] / weights[weights > 0]).min(initial=held.sum())
    total, room = held.sum() if total is None else total, highest_rate * held
    full = np.zeros(len(held), dtype=bool)
    while True:
        rest = weights * (total - room[full].sum()) / max(weights[~full].sum(), 1e-12)
        goal = np.where(full, room, rest)
        if not (goal > room).any():
            return goal
        full |= goal > room


def fit(docs: DataFrame, labels: DataFrame, targets: dict[str, float], total: float | None = None,
        highest_rate: float = 1.0, per_domain: int = 300, longest: int = 50_000, max_steps: int = 20,
        tolerance: float = 2e-3) -> Mix | None:
    """Find the rates at which ``docs`` (doc_id, text) match ``targets``.

    ``labels`` (doc_id, domain) teach the domains; about ``per_domain`` whole
    texts of each, of at most ``longest`` characters, are used.  ``targets``
    are relative weights by domain; a domain without a target keeps its share
    of the corpus, and targets without labelled texts are left out.  ``total``
    is the number of words to aim for: by default as many as ``docs`` have,
    for which scarce domains repeat, or, where ``highest_rate`` lets none
    repeat, as many as allow every target.  None if there is nothing to learn
    from or to mix.

    Every step is one sum over all documents.  It moves each document's rate
    along the gradient of the squared differences, measured so that one step
    would solve the problem if no rate met its bounds.  The steps up to the
    smallest difference are kept.
    """
    labels = labels.where("doc_id is not null and domain is not null").select(
        F.col("doc_id").cast("bigint"), F.col("domain").cast("string"))
    mix = _classifier(docs, labels, per_domain, longest, highest_rate)
    weights = np.array([targets.get(d, np.nan) for d in mix.domains]) if mix else np.zeros(0)
    if not np.nansum(weights):
        return None
    count = len(weights)
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    rows = staged(docs.where("text is not null").select(
        words.cast("double").alias("words"), membership(mix, F.col("text")).alias("member")), "membership")
    pairs = rows.agg(*[F.coalesce(F.sum(F.col("words") * F.col("member")[i] * F.col("member")[j]), F.lit(0.0))
                       for i in range(count) for j in range(count)]).first()
    spread = np.array(pairs, dtype=float).reshape(count, count)
    held = spread.sum(axis=1)       # the probabilities of a text add up to 1
    goal = _goal(held, weights, total, highest_rate)
    inverse = np.linalg.pinv(spread)
    misses = []
    for _ in range(max_steps):
        own = F.col("words") * rate(mix, F.col("member"))
        sums = rows.withColumn("own", own).agg(*[
            F.coalesce(F.sum(F.col("own") * F.col("member")[i]), F.lit(0.0)) for i in range(count)]).first()
        missed = np.array(sums, dtype=float) - goal
        misses.append(np.abs(missed).max())
        if misses[-1] <= tolerance * max(goal.sum(), 1):
            break
        mix.steps.append((inverse @ missed).tolist())
    mix.steps = mix.steps[:int(np.argmin(misses))]
    return mix


def copies(doc_id: Column, rate: Column, seed: int = 5) -> Column:
    """How often a document appears: its rate, rounded up or down by a hash
    of its id so that the expected number is the rate."""
    draw = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")).cast("int")


def repeated(docs: DataFrame, mix: Mix | None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and others), each as often as its
    copies say."""
    if mix is None:
        return docs
    # The whole row is one column here, so that none of its own can clash.
    times = docs.select(F.struct("*").alias("row"), copies(F.col("doc_id"), text_rate(mix, F.col("text"))).alias("copies"))
    return times.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed(docs: DataFrame, mix: Mix | None) -> DataFrame:
    """(doc_id, membership, rate, copies) for every row of ``docs``.

    Null texts count as empty.  Without a mix every rate is 1 and the
    membership null.
    """
    if mix is None:
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(None).cast("map<string,double>").alias("membership"),
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    rows = docs.select(F.col("doc_id").cast("bigint"), membership(mix, F.col("text")).alias("member"))
    return rows.withColumn("rate", rate(mix, F.col("member"))).select(
        "doc_id", F.map_from_arrays(F.array(*map(F.lit, mix.domains)), "member").alias("membership"), "rate",
        copies(F.col("doc_id"), F.col("rate")).alias("copies"))
