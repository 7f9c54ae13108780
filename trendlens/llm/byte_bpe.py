"""Byte-level BPE over a corpus: every distinct word is encoded once.

Texts are cut into pre-tokens, block by block (a block is a bounded part of an
Arrow batch).  Each distinct pre-token of a block travels once to the task that
owns the word; that task encodes the word once and sends the ids back to the
block, where the order of its words turns them into texts again.
"""

from __future__ import annotations

import base64
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.packing import Numbering, by_frequency, from_frequency, pack, release, squeeze, unpack
from trendlens.llm.staging import utf8

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 8 << 20   # of text in a block; its arrays take some 30 times that

# Rows of words have numbers (their places in the block's list of words),
# spelling and lengths; the row of the block's texts has docs, sizes and order.
WORDS = ("block bigint, owner int, numbers binary, spelling binary, lengths binary, "
         "docs array<bigint>, sizes binary, order binary")
CODED = "block bigint, numbers binary, ids binary, lengths binary, docs array<bigint>, sizes binary, order binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a .tiktoken file on the machine that calls."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _words(owners: int):
    """Blocks of documents to a row for the texts, and one for each task that
    owns some of the block's words."""
    def run(batches):
        import pyarrow as pa
        import regex
        from pyspark import TaskContext

        split, part = regex.compile(SPLIT).findall, TaskContext.get().partitionId()
        kinds = (pa.int64(), pa.int32(), *[pa.binary()] * 3, pa.list_(pa.int64()), *[pa.binary()] * 2)
        names = ["block", "owner", "numbers", "spelling", "lengths", "docs", "sizes", "order"]
        for number, (batch, texts) in enumerate(utf8(batches, limit=BLOCK_BYTES)):
            block = (part << 32) + number
            index = Numbering()
            found = [np.fromiter(map(index.__getitem__, split(text.decode())), dtype=np.int32) for text in texts]
            listed, places = by_frequency(np.concatenate(found))
            rows = [(block, (number + part) % owners, None, None, None, batch.column("doc_id").to_pylist(),
                     pack(np.array([len(f) for f in found])), squeeze(pack(places)))]
            spelling = [word.encode() for word in index]
            spelling = [spelling[i] for i in listed]
            owner = np.fromiter(map(zlib.crc32, spelling), dtype=np.int64, count=len(spelling)) % owners
            by_owner = np.argsort(owner, kind="stable")
            for own in np.split(by_owner, np.flatnonzero(np.diff(owner[by_owner])) + 1):
                if len(own):
                    words = [spelling[i] for i in own]
                    rows.append((block, int(owner[own[0]]), pack(np.diff(own, prepend=0)), squeeze(b"".join(words)),
                                 pack(np.array([len(w) for w in words])), None, None, None))
            for start in range(0, len(rows), 256):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows[start:start + 256]), kinds)], names=names)
    return run


def _code(ranks):
    """Rows of words to rows of ids; a word is encoded when first met."""
    def run(batches):
        import pyarrow as pa
        import tiktoken

        # The words are split already: the pattern takes each as a whole.
        encode = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks.value,
                                   special_tokens={}).encode_ordinary
        known: dict[bytes, list[int]] = {}

        def coded(spelling, sizes):
            if spelling is None:
                return None, None
            words, ends, found = release(spelling), np.cumsum(unpack(sizes)).tolist(), []
            for start, end in zip([0, *ends], ends):
                word = words[start:end]
                if word not in known:
                    if len(known) >= 1 << 17:   # bounds the memory of a task
                        known.clear()
                    known[word] = encode(word.decode())
                found.append(known[word])
            return squeeze(pack(np.array([i for ids in found for i in ids]))), pack(np.array([len(ids) for ids in found]))

        for batch in batches:
            rows = [coded(spelling.as_py(), sizes.as_py())
                    for spelling, sizes in zip(batch.column("spelling"), batch.column("lengths"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("numbers"), pa.array([ids for ids, _ in rows], pa.binary()),
                 pa.array([lengths for _, lengths in rows], pa.binary()), *map(batch.column, ("docs", "sizes", "order"))],
                names=["block", "numbers", "ids", "lengths", "docs", "sizes", "order"])
    return run


def _reassemble(rows):
    """All rows of one block to its documents with their ids in text order."""
    import pyarrow as pa
    import pyarrow.compute as pc

    text = rows.filter(pc.is_valid(rows["docs"])).to_pylist()[0]
    words = rows.filter(pc.is_valid(rows["numbers"]))
    none = np.zeros(0, dtype=np.int64)
    listed = np.concatenate([none, *(np.cumsum(unpack(n)) for n in words["numbers"].to_pylist())])
    ids = np.concatenate([none, *(unpack(release(i)) for i in words["ids"].to_pylist())])
    lengths = unpack(b"".join(words["lengths"].to_pylist()))
    row = np.empty_like(listed)
    row[listed] = np.arange(len(listed))
    word = row[from_frequency(unpack(release(text["order"])), len(listed))]
    ends = np.cumsum(lengths[word])
    begin = (np.cumsum(lengths) - lengths)[word]
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - lengths[word]), lengths[word])
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(unpack(text["sizes"]))]).astype(np.int64)]
    return pa.table({"doc_id": pa.array(text["docs"], pa.int64()), "ids": pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(ids[taken], pa.int32()))})


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids ARRAY<INT>) for every row of ``docs`` (doc_id, text).

    The ids are those of the tiktoken library with ``ranks`` and the SPLIT
    pattern, without special tokens.  Null and empty texts have no ids.
    Repeated rows and rows without doc_id are each returned.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    words = rows.mapInArrow(_words(owners), WORDS).repartition(owners, "owner")
    coded = words.mapInArrow(_code(spark.sparkContext.broadcast(ranks)), CODED)
    return coded.groupBy("block").applyInArrow(_reassemble, "doc_id bigint, ids array<int>")


def decode(coded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``coded`` (doc_id, ids) with the bytes that the ids stand for, as
    column ``bytes``; null ids give null, unknown ids fail.

    The token table is joined on the id in each task: it is broadcast, and
    holds one row for each entry of the rank file, whatever the corpus.
    """
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = coded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches):
        import pyarrow as pa

        spellings = pa.array(table.value, pa.large_binary())
        # Few texts at a time: their tokens take several times their bytes.
        for batch in (batch.slice(start, 256) for batch in batches for start in range(0, len(batch), 256)):
            ids = batch.column("ids")
            joined = spellings.take(ids.flatten())
            ends = np.frombuffer(joined.buffers()[1], dtype=np.int64, count=len(joined) + 1 + joined.offset)
            lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            cuts = ends[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
            data = memoryview(joined.buffers()[2] or b"")
            texts = [data[a:b].tobytes() if ok else None
                     for a, b, ok in zip(cuts, cuts[1:], ids.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["doc_id", "ids", "bytes"])

    return coded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, bytes binary")
