"""Alignment of two tokenizers against a plain walk over each text."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from trendlens.llm import alignment, vocabularies

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [(1, "Hello <|endoftext|> world, it's  10 o'clock!\n\n ok"), (2, None), (3, ""), (4, "é漢字  x\x1c'S <s> </s>"),
       (1, "again"), (None, " two  spaces "), (5, "long wörd " * 600), (6, "a" * 2_000), (7, "▁ is no space"),
       (8, "ﬁne ligature and ½"), (9, "tab\tand\r\nbreaks"), (10, "again"), (10, "again"), (11, "🎉 party")]
WORDS = "the quick brown fox internationalization überraschung año niño l'eau 12345 tokenization x y".split()


@pytest.fixture(scope="module")
def tokenizers():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return alignment.Tokenizers(vocabularies.read_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.json")), file.read())


def ends(ids, spelt):
    return np.cumsum([len(spelt(i)) for i in ids]).tolist()


def plain(rows):
    """Every pair of tokens of a text, one text after the other."""
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = vocabularies.byte_letters()
    spelt_a = lambda i: bytes(letters[c] for c in library.id_to_token(i))
    spelt_b = lambda i: (bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                         else model.id_to_piece(i).replace("▁", " ").encode())
    texts = []
    for doc, text in rows:
        a, b = (library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        if not b"".join(map(spelt_a, a)) == b"".join(map(spelt_b, b)) == b" " + (text or "").encode():
            a = b = []
        end_a, end_b = ends(a, spelt_a), ends(b, spelt_b)
        links, low = [], 0
        for x, start, end in zip(a, [0, *end_a], end_a):
            while low < len(b) and end_b[low] <= start:
                low += 1
            at = low
            while at < len(b) and (end_b[at - 1] if at else 0) < end:
                links.append((x, b[at]))
                at += 1
        cuts = sorted(set(end_a) & set(end_b))
        groups = ";".join("|".join(",".join(str(x) for x, e in zip(ids, found) if low < e <= high)
                                   for ids, found in ((a, end_a), (b, end_b))) for low, high in zip([0, *cuts], cuts))
        texts.append((doc, len(a), len(b), len(cuts), links, groups))
    count = Counter(link for *_, links, _ in texts for link in links)
    most = {}
    for (_, b), times in count.items():
        most[b] = max(times, most.get(b, 0))
    return [(doc, n_a, n_b, n_groups, len(links), sum(count[link] == most[link[1]] for link in links),
             sum(count[link] for link in links), sha256(groups.encode()).hexdigest() if groups else "", groups)
            for doc, n_a, n_b, n_groups, links, groups in texts]


def made_up(count):
    rng = np.random.default_rng(4)
    return [(100 + i, " ".join(rng.choice(WORDS, rng.integers(1, 300)))) for i in range(count)]


@pytest.mark.parametrize("rows", [ODD + made_up(60), [(1, None), (2, "")], []])
def test_alignment_equals_a_plain_walk(spark, tokenizers, rows):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows],
                                 "doc_id bigint, text string, groups string, pairs int")   # the last two clash by name
    got = alignment.align(docs, tokenizers, keep_groups=True).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain(rows)))


def test_walk_is_the_same_from_any_number_of_places():
    rng = np.random.default_rng(7)
    end_a, end_b = (np.append(np.sort(rng.choice(999, n, replace=False)) + 1, 1000) for n in (300, 400))
    whole = alignment.walk(end_a, end_b, np.array([0]))
    parts = alignment.walk(end_a, end_b, np.arange(0, 301, 7))
    assert sorted(zip(*whole[:2])) == sorted(zip(*parts[:2])) and len(whole[0]) == len({*end_a, *end_b})
    assert all((x == y).all() for x, y in zip(whole[2:], parts[2:]))
