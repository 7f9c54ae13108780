"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text spell the same bytes.  Walking along them with
one pointer each, tokens are linked where their bytes overlap, and the text can
be cut where both end together.  A task walks along many texts in lockstep: one
NumPy vector holds all pointers, each step moves all of them, and texts that
have ended drop out.  Long texts take part in several places at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.staging import staged, utf8
from trendlens.llm.vocabularies import encoding

STRIDE = 256            # tokens from one pointer's start to the next one's in a text
BLOCK_BYTES = 4 << 20   # of text that a task walks along together

COUNTED = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups_sha256 string, pairs array<bigint>, times array<int>")
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string")


@dataclass
class Tokenizers:
    """A byte-level BPE vocabulary (A) and a sentencepiece model's bytes (B)."""

    vocabulary: tuple[dict[bytes, int], dict[str, int]]
    pieces: bytes

    def load(self):
        """For A and B: a function from text to ids, and the bytes of each id.
        Both see a text behind one space; B adds it by itself."""
        import sentencepiece

        ranks, special = self.vocabulary
        coder, spelt_a = encoding(ranks, special), {number: token for token, number in ranks.items()}
        model = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        names = [model.id_to_piece(number) for number in range(model.get_piece_size())]
        spelt_b = [bytes([int(name[3:5], 16)]) if model.is_byte(number) else name.replace("▁", " ").encode()
                   for number, name in enumerate(names)]
        return ((lambda text: coder.encode_ordinary(" " + text)),
                [spelt_a.get(number, b"") for number in range(max(spelt_a) + 1)]), (model.encode, spelt_b)


def walk(end_a: np.ndarray, end_b: np.ndarray, first: np.ndarray):
    """Links and cuts between two token sequences that spell the same bytes.

    ``end_a`` and ``end_b`` hold each token's last byte (counted from 1), and
    ``first`` the A tokens, from 0 on, at which a pointer starts; it goes as far
    as the next one's start.  Returns the A and the B token of every link, and
    for each A and each B token whether a cut follows it.
    """
    at, stop = first, np.append(first[1:], len(end_a))
    other = np.searchsorted(end_b, np.append(0, end_a)[at], side="right")
    links, cut_a, cut_b = [(at[:0], at[:0])], np.zeros(len(end_a), dtype=bool), np.zeros(len(end_b), dtype=bool)
    while len(at):
        links.append((at, other))
        here, there = end_a[at], end_b[other]
        cut = here == there
        cut_a[at[cut]] = cut_b[other[cut]] = True
        at, other = at + (here <= there), other + (there <= here)
        going = at < stop
        at, other, stop = at[going], other[going], stop[going]
    return *(np.concatenate(side) for side in zip(*links)), cut_a, cut_b


def _labels(count_a: int, count_b: int):
    """Ids as text with what follows them: for A a comma, or a bar at the end
    of a group; for B a comma, or a semicolon."""
    import pyarrow as pa

    return pa.array([f"{number}{mark}" for count, last in ((count_a, "|"), (count_b, ";"))
                     for number in range(count) for mark in (",", last)], pa.large_binary())


def _groups(a, b, cut_a, cut_b, labels, count_a: int):
    """The groups of all texts in order, as text, and where each A token's and
    each B token's text starts."""
    group_a, group_b = (np.cumsum(cut) - cut for cut in (cut_a, cut_b))
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    label = np.empty(len(a) + len(b), dtype=np.int64)
    label[place_a], label[place_b] = 2 * a + cut_a, 2 * (b + count_a) + cut_b
    text = labels.take(label)
    starts = np.frombuffer(text.buffers()[1], dtype=np.int64, count=len(text) + 1)
    return memoryview(text.buffers()[2] or b""), starts, place_a


def _count(tokenizers, keep_groups: bool):
    """Texts to their counts, groups, and distinct linked pairs of ids."""
    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        (encode_a, spelt_a), (encode_b, spelt_b) = tokenizers.value.load()
        size_a, size_b = (np.array([len(token) for token in spelt]) for spelt in (spelt_a, spelt_b))
        labels, none = _labels(len(spelt_a), len(spelt_b)), np.zeros(0, dtype=np.int64)
        for number, (batch, texts) in enumerate(utf8(batches, limit=BLOCK_BYTES)):
            found = []
            for text in texts:
                ids_a, ids_b = (encode(text.decode()) if text else [] for encode in (encode_a, encode_b))
                same = b"".join(map(spelt_a.__getitem__, ids_a)) == b"".join(
                    map(spelt_b.__getitem__, ids_b)) == b" " + text
                found.append((np.array(ids_a), np.array(ids_b)) if same else (none, none))
            a, b = (np.concatenate(side).astype(np.int64) for side in zip(*found))
            count_a, count_b = (np.array([len(ids) for ids in side]) for side in zip(*found))
            start = np.cumsum(count_a) - count_a
            text_of = np.repeat(np.arange(len(texts)), count_a)
            first = np.flatnonzero((np.arange(len(a)) - start[text_of]) % STRIDE == 0)
            link_a, link_b, cut_a, cut_b = walk(np.cumsum(size_a[a]), np.cumsum(size_b[b]), first)
            data, at, place = _groups(a, b, cut_a, cut_b, labels, len(spelt_a))
            begins = at[np.append(place, len(at) - 1)[np.append(start, len(a))]]
            groups = [bytes(data[low:high - 1]) if high > low else b"" for low, high in zip(begins, begins[1:])]
            # Linked ids by text, each distinct pair once.
            pairs = len(spelt_a) * len(spelt_b)
            keys, times = np.unique(text_of[link_a] * pairs + a[link_a] * len(spelt_b) + b[link_b], return_counts=True)
            cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * pairs).astype(np.int32)
            columns = {
                "block": np.full(len(texts), (part << 32) + number), "doc_id": batch.column("doc_id"),
                "n_a": count_a, "n_b": count_b, "n_groups": np.bincount(text_of, cut_a, len(texts)).astype(np.int64),
                "n_links": np.bincount(text_of[link_a], minlength=len(texts)),
                "groups_sha256": [sha256(group).hexdigest() if group else "" for group in groups],
                "pairs": pa.ListArray.from_arrays(cuts, pa.array(keys % pairs)),
                "times": pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32)))}
            if keep_groups:
                columns["groups"] = [group.decode() for group in groups]
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _sum_up(docs, known):
    """One block's texts with what the corpus says of their pairs."""
    import pyarrow as pa

    order = np.argsort(known["pair"].to_numpy())
    pair, count, best = (known[name].to_numpy()[order] for name in ("pair", "count", "best"))
    pairs, times = (docs[name].combine_chunks() for name in ("pairs", "times"))
    at, times = np.searchsorted(pair, pairs.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(pairs.value_lengths().to_numpy())
    sums = [np.diff(np.append(0, np.cumsum(value))[np.append(0, ends)]) for value in (times * best[at], times * count[at])]
    found = docs.drop(["block", "pairs", "times"]).append_column("n_best", pa.array(sums[0])).append_column(
        "count_sum", pa.array(sums[1]))
    return found.select([*(field.split()[0] for field in ALIGNED.split(", ")),
                         *(["groups"] if "groups" in docs.column_names else [])])


def align(docs: DataFrame, tokenizers: Tokenizers, keep_groups: bool = False) -> DataFrame:
    """Align the tokens of A and B in every text of ``docs`` (doc_id, text).

    Returns for each row, repeated ones too: doc_id, n_a and n_b (tokens),
    n_groups (parts between cuts), n_links (pairs of tokens that overlap), n_best
    (links between ids of which the corpus links none more often with that B
    id), count_sum (over links: how often the corpus links their ids),
    groups_sha256 and, if asked for, groups (``a1,a2|b1;a3|b2,b3``).  Null and
    empty texts, and those that a tokenizer does not spell byte for byte, have
    no tokens: zeros and empty strings.

    A block of texts sends each distinct pair of ids once to be counted over
    the corpus, and its texts meet the counts of just these pairs again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    more = ", groups string" * keep_groups
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    texts = staged(rows.mapInArrow(_count(shared, keep_groups), COUNTED + more), "links")
    links = texts.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    seen = staged(links.groupBy("block", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("times")), "pairs")
    pieces = len(tokenizers.load()[1][1])
    count = seen.groupBy("pair").agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair") % pieces))     # of the same B id
    count = count.withColumn("best", (F.col("count") == most).cast("bigint"))
    known = seen.select("block", "pair").join(count, "pair")
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_sum_up, ALIGNED + more)
