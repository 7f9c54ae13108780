"""Language identification with string kernels.

Two texts are alike as far as they contain the same byte n-grams (a blended
spectrum: all lengths from 1 to LONGEST, presence only).  Nyström landmarks
stand in for the full kernel matrix, and one ridge regression per language
separates it from the rest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.staging import utf8

LONGEST = 3
SLOTS = 1 << 14         # n-grams are hashed to this many slots
ROWS = 256              # texts in one matrix product
UNKNOWN = "und"
ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class Languages:
    """Languages in order, the landmarks' n-grams (slot, landmark) and each
    language's weight for the likeness to each landmark."""

    names: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: list[bytes]) -> np.ndarray:
    """Which n-grams each text contains, scaled to length 1."""
    found = np.zeros((len(texts), SLOTS), dtype=np.float32)
    for row, text in zip(found, texts):
        single = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint32)
        code = np.zeros(len(single) + 1, dtype=np.uint32)
        for n in range(1, min(LONGEST, len(single)) + 1):
            code = code[:-1] * np.uint32(257) + single[n - 1:] + np.uint32(1)
            row[code * np.uint32(2654435761) >> np.uint32(18)] = 1
    return found / np.maximum(np.sqrt(found.sum(axis=1, keepdims=True)), 1)


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


def train(texts: list[bytes], langs: list[str], landmarks: int = 128, ridge: float = 1e-3) -> Languages:
    """Kernel ridge regression, one language against the rest, on the
    likeness to ``landmarks`` of the texts."""
    names = sorted(set(langs))
    grams = np.concatenate([presence(texts[i:i + ROWS]) for i in range(0, len(texts), ROWS)])
    picked = grams[np.random.default_rng(7).permutation(len(texts))[:landmarks]]
    values, vectors = np.linalg.eigh((picked @ picked.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = (grams @ picked.T).astype(np.float64) @ root
    targets = np.where(np.array(langs)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(texts) * np.eye(mapped.shape[1]), mapped.T @ targets)
    return Languages(names, np.ascontiguousarray(picked.T), (root @ solved).astype(np.float32))


def fit(docs: DataFrame, per_language: int = 300, longest: int = 50_000) -> Languages | None:
    """Learn from ``docs`` (doc_id, text, lang) with a non-null lang.

    About ``per_language`` whole texts of each language, of at most
    ``longest`` characters, are used, picked by a hash of their id.  None
    without labelled texts.
    """
    known = docs.where("text is not null and lang is not null").where(F.length("text") <= longest).select(
        "doc_id", F.col("text").cast("string"), "lang")
    shares = docs.where("lang is not null").groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(F.broadcast(shares), "lang").where(draw * F.col("count") < per_language).select(
        "text", "lang").collect()
    sample = [(row["text"].encode(), row["lang"]) for row in sample if has_letter(row["text"].encode())]
    return train([text for text, _ in sample], [lang for _, lang in sample]) if sample else None


def identify(docs: DataFrame, model: Languages | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is the winning regression's output, moved to the range 0 to 1;
    ties go to the first language by name.  Null texts, texts without a
    letter and all texts without a model are ``und`` with score 0.  Repeated
    rows are each returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        import pyarrow as pa

        model = shared.value
        for batch, texts in utf8(batches):
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            rows = [i for i, text in enumerate(texts) if model and has_letter(text)]
            for start in range(0, len(rows), ROWS):
                own = rows[start:start + ROWS]
                outputs = presence([texts[i] for i in own]) @ model.landmarks @ model.weights
                scores[own] = np.clip((outputs.max(axis=1) + 1) / 2, 0, 1)
                for i, best in zip(own, outputs.argmax(axis=1)):
                    langs[i] = model.names[best]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")
