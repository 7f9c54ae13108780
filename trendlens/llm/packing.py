"""Compact forms of the order in which words stand in a block of texts."""

from __future__ import annotations

import numpy as np


PART = 1 << 18      # numbers or groups that are converted together


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers of 0 or more in 7-bit groups, lowest first; the last
    group of a number has no high bit."""
    return b"".join(_pack(numbers[start:start + PART]) for start in range(0, len(numbers), PART))


def _pack(numbers: np.ndarray) -> bytes:
    left, groups, shown = numbers.astype(np.uint64), [], []
    more = np.ones(len(left), dtype=bool)
    while more.any():
        groups.append((left & np.uint64(127)).astype(np.uint8))
        shown.append(more)
        left = left >> np.uint64(7)
        more = more & (left > 0)
        groups[-1] |= more.astype(np.uint8) << 7
    return np.stack(groups, axis=1)[np.stack(shown, axis=1)].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    groups = np.frombuffer(packed, dtype=np.uint8)
    numbers, start, filled = np.empty(np.count_nonzero(groups < 128), dtype=np.int64), 0, 0
    while start < len(groups):
        part = groups[start:start + PART]
        ends = np.flatnonzero(part < 128)
        part = part[:ends[-1] + 1]
        starts = np.concatenate([[0], ends[:-1] + 1])
        place = np.arange(len(part)) - np.repeat(starts, ends - starts + 1)
        numbers[filled:filled + len(ends)] = np.add.reduceat((part & 127).astype(np.int64) << 7 * place, starts)
        start, filled = start + len(part), filled + len(ends)
    return numbers


class Numbering(dict):
    """Gives each new key the next number."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def in_order(counts: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """The number of the word at each position.  ``gaps`` holds, word by word,
    the first position and the distances to the ``counts`` - 1 next ones."""
    at, firsts = np.cumsum(gaps), np.cumsum(counts) - counts
    at -= np.repeat(at[firsts] - gaps[firsts], counts)
    word = np.empty(len(at), dtype=np.int32)
    word[at] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return word


def squeeze(data: bytes) -> bytes:
    """Compressed ``data``, after 8 bytes that hold its length."""
    import pyarrow as pa

    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def release(squeezed: bytes) -> bytes:
    """The data that ``squeeze`` was given."""
    import pyarrow as pa

    return pa.decompress(squeezed[8:], int.from_bytes(squeezed[:8], "little"), codec="zstd", asbytes=True)


def by_frequency(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words, most frequent first, and the text as places in that
    list from 1 on.  ``words`` are numbered in order of appearance, so those
    that appear once need no place: 0 stands for the next of them."""
    counts = np.bincount(words)
    order = np.argsort(-counts, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(1, len(order) + 1)
    return order, np.where(counts == 1, 0, place)[words]


def from_frequency(places: np.ndarray, distinct: int) -> np.ndarray:
    """Indexes, from 0 on, into the list of ``distinct`` words by frequency."""
    once = places == 0
    return np.where(once, distinct - once.sum() + np.cumsum(once) - 1, places - 1)
