"""Packing of documents into sequences, on small made-up texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlens.llm import sequences, vocabularies

ODD = [(1, "Hello <|endoftext|> world, it's 10 o'clock!\n\n ok"), (2, None), (3, ""), (4, "é漢字  x\x00\x1c'S"), (1, "again"),
       (None, " \n\t "), (5, "long word " * 20_000), (6, "a" * 5_000), (7, "one two three"), (7, "one two three")]
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, rows):
    """The last three columns only clash by name."""
    return spark.createDataFrame([(i, t, "x", 0, 0) for i, t in rows],
                                 "doc_id bigint, text string, ids string, offset int, length int")


@pytest.mark.parametrize("size", [16, 1024])
def test_every_token_lands_in_one_place(spark, size):
    cut = sequences.pieces(table(spark, ODD), vocabularies.read_vocabulary(FILE), 2, size, keep_ids=True)
    rows = sequences.pack(cut, size).collect()
    library = Tokenizer.from_file(FILE)
    want = sorted(repr((i, [*library.encode(t or "", add_special_tokens=False).ids, 2])) for i, t in ODD)
    texts, filled = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"] or 0, r["piece"], r["ids_crc32"])):
        assert row["length"] == len(row["ids"]) and row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        assert row["piece"] == 0 or row["length"] == size
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
        texts[row["doc_id"], row["start"]].append(row["ids"])
    for parts in filled.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= size
    once = [(i, t) for i, t in ODD if i not in (1, 7)]
    joined = [repr((doc, [x for (d, _), ids in sorted(texts.items(), key=lambda e: (e[0][0] or 0, e[0][1]))
                          if d == doc for x in ids[0]])) for doc, _ in once]
    assert set(joined) <= set(want) and sum(len(r["ids"]) for r in rows) == sum(len(eval(w)[1]) for w in want)


def test_no_documents(spark):
    cut = sequences.pieces(table(spark, []), vocabularies.read_vocabulary(FILE), 2, 1024)
    assert sequences.pack(cut, 1024).collect() == []


def fewest(lengths, size):
    """By trying everything."""
    best = len(lengths)

    def place(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(lengths):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] >= lengths[at]:
                place(at + 1, [*bins[:i], bins[i] - lengths[at], *bins[i + 1:]])
        place(at + 1, [*bins, size - lengths[at]])

    place(0, [])
    return best


def test_close_to_the_fewest_sequences():
    rng, used, least = np.random.default_rng(5), 0, 0
    for _ in range(60):
        lengths = np.sort(rng.integers(10, 70, 11))[::-1]
        bins = sequences.Bins(lengths, 100)
        bins.search()
        fill = np.bincount(bins.bin, lengths, minlength=len(bins.room))
        assert (fill == 100 - bins.room).all() and fill.max() <= 100
        used, least = used + np.count_nonzero(fill), least + fewest(lengths.tolist(), 100)
    assert least <= used <= 1.03 * least


def test_search_empties_a_bin_by_exchanges():
    """40+30, 45+25 and 60 leave rooms of 30, 30 and 40; exchanges make two full bins of them."""
    bins = sequences.Bins(np.array([40, 30, 45, 25, 60]), 100)
    bins.bin, bins.room = np.array([0, 0, 1, 1, 2]), np.array([30, 30, 40])
    bins.search()
    assert sorted(bins.room.tolist()) == [0, 0, 100]


def test_vocabulary_equals_the_rank_file():
    import base64

    tokens, special = vocabularies.read_vocabulary(FILE)
    with open(FILE.replace(".json", ".tiktoken"), "rb") as lines:
        assert tokens == {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    assert special == {"<|endoftext|>": 50256}
