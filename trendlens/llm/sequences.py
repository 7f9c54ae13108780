"""Packing of documents into sequences of a fixed number of tokens.

Documents become pieces no longer than a sequence.  Shorter ones share
sequences: each goes where it fits best, and a local search then exchanges and
moves pieces between sequences that are not full, so that the fuller ones fill
up and the emptier ones run empty.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.staging import staged, utf8
from trendlens.llm.vocabularies import encoding

SHARD = 1 << 15     # pieces that are packed together, about

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pieces(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int]], end_id: int, length: int,
           keep_ids: bool = False) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces of at most ``length`` tokens.

    A document is the ids of its text, special tokens included where the text
    spells them, and ``end_id``; null counts as an empty text.  All pieces of a
    document but the first have the full length.  Returns doc_id, piece (from
    0), start (tokens before it), length, ids_crc32 (of its ids as unsigned
    little-endian 32-bit numbers) and, if asked for, ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        import pyarrow as pa

        coder = encoding(*shared.value)
        for batch, texts in utf8(batches, limit=2 << 20):
            rows, kept = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts):
                ids = np.array([*coder.encode(text.decode(), allowed_special="all"), end_id], dtype="<u4")
                first = len(ids) % length or length
                for piece, end in enumerate(range(first, len(ids) + 1, length)):
                    start = max(0, end - length)
                    part = ids[start:end]
                    rows.append((doc, piece, start, end - start, zlib.crc32(part)))
                    kept.append(part.astype(np.int32) if keep_ids else None)
            columns = [pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, PIECES + ", ids array<int>" * keep_ids)


class Bins:
    """Sequences of ``size`` tokens that hold pieces of the given lengths."""

    def __init__(self, lengths: np.ndarray, size: int):
        """Put each piece, longest first, where it leaves the least room."""
        self.lengths, self.size = lengths.astype(np.int64), size
        self.bin, self.room = np.zeros(len(lengths), dtype=np.int64), []
        open_bins, rooms = defaultdict(list), 0     # bins by their room, and the rooms that exist as bits
        for item in np.argsort(-self.lengths, kind="stable").tolist():
            length = int(self.lengths[item])
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                number = open_bins[room].pop()
                rooms ^= 0 if open_bins[room] else 1 << room
            else:
                room, number = size, len(self.room)
                self.room.append(size)
            self.bin[item], self.room[number] = number, room - length
            open_bins[room - length].append(number)
            rooms |= 1 << room - length
        self.room = np.array(self.room, dtype=np.int64)

    def search(self) -> None:
        """Empty bins, the least full one first.  A bin's pieces move to fuller
        bins, or change places with one or two shorter pieces there.  Each step
        fills a fuller bin further at the cost of an emptier one, so the sum of
        squared fills rises and the search ends: when it empties no
        more bins, or when the pieces could not do with fewer."""
        fewest, used = -(-int(self.lengths.sum()) // self.size), len(self.room) + 1
        while fewest < np.count_nonzero(self.room < self.size) < used:
            used = np.count_nonzero(self.room < self.size)
            loose = np.flatnonzero(self.room[self.bin] > 0)     # pieces of bins that are not full
            for number in np.argsort(-self.room, kind="stable").tolist():
                while 0 < self.room[number] < self.size and self._step(number, loose):
                    pass

    def _step(self, source: int, loose: np.ndarray) -> bool:
        """Make the exchange that takes most out of ``source``; False if none does."""
        bins = self.bin[loose]
        room = self.room[bins]
        own, others = loose[bins == source], (room > 0) & (room <= self.room[source]) & (bins != source)
        others, room = loose[others], room[others]
        lengths = self.lengths[others]
        best = (0, None, None)
        for item in own[np.argsort(-self.lengths[own])].tolist():
            length = int(self.lengths[item])
            if length <= best[0]:
                break
            fits = np.flatnonzero(room >= length)
            if len(fits):       # the piece moves
                best = (length, item, (self.bin[others[fits[np.argmin(room[fits])]]], []))
                continue
            gain = np.where(room + lengths >= length, length - lengths, 0)      # one for one
            if len(gain) and gain.max() > best[0]:
                at = int(gain.argmax())
                best = (int(gain[at]), item, (self.bin[others[at]], [others[at]]))
            pair = self._pair(others, length, best[0])
            if pair:
                best = (pair[0], item, pair[1])
        if not best[0]:
            return False
        gain, item, (target, back) = best
        self.bin[item], self.bin[back] = target, source
        self.room[target] -= gain
        self.room[source] += gain
        return True

    def _pair(self, others: np.ndarray, length: int, least: int):
        """The two pieces of one bin that are shorter than ``length`` together
        by as much as its room allows, and by more than ``least``."""
        order = others[np.lexsort((self.lengths[others], self.bin[others]))]
        best = None
        for apart in range(1, 4):       # neighbours by length within a bin
            first, second = order[:-apart], order[apart:]
            gain = length - self.lengths[first] - self.lengths[second]
            gain = np.where((self.bin[first] == self.bin[second]) & (gain <= self.room[self.bin[first]]), gain, 0)
            if len(gain) and gain.max() > least:
                at = int(gain.argmax())
                least, best = int(gain[at]), (int(gain[at]), (self.bin[first[at]], [first[at], second[at]]))
        return best


def pack(parts: DataFrame, size: int) -> DataFrame:
    """Put ``parts`` (with a ``length`` of 1 to ``size`` tokens) into as few
    sequences of ``size`` tokens as the search finds.

    Returns the rows of ``parts``, repeated ones too, with sequence_id and
    offset, the tokens before the part in its sequence.  Parts of full length
    are sequences of their own.  The others are dealt to groups of about SHARD
    by chance, whatever document they are from, and each group is packed by one
    task; it leaves one sequence at most that a single group would not need.
    """
    stored = staged(parts, "pieces").withColumn("_row", F.monotonically_increasing_id())
    whole = stored.where(F.col("length") >= size).withColumns(
        {"sequence_id": 2 * F.col("_row") + 1, "offset": F.lit(0).cast("bigint")}).drop("_row")
    short = stored.where(F.col("length") < size)
    groups = -(-short.count() // SHARD) or 1
    names = [*parts.columns, "sequence_id", "offset"]

    def run(rows):
        import pyarrow as pa

        lengths = rows["length"].to_numpy()
        bins = Bins(lengths, size)
        bins.search()
        order = np.argsort(bins.bin, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.flatnonzero(np.diff(bins.bin[order], prepend=-1))
        offset = np.empty_like(before)
        offset[order] = before - np.repeat(before[first], np.diff([*first, len(order)]))
        sequence = 2 * ((rows["_group"][0].as_py() << 32) + bins.bin)
        return rows.drop(["_row", "_group"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset)).select(names)

    packed = short.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))).groupBy("_group").applyInArrow(
        run, whole.schema)
    return whole.select(names).union(packed.select(names))
