"""How likely a word's spelling is: logistic mixing of bit predictors.

A word and the space after it are predicted bit by bit.  For each bit, the
bytes before it in the word (one to four of them, hashed) look up how often the
bit was set there in the known words.  These predictions are mixed in the
logistic domain, with weights chosen by the place in the word and in the byte,
and the result is refined by a table of how right such results were.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

ORDERS = 4
SLOTS = 1 << 13         # hashed contexts of each order
PLACES = 4              # first, second, third and later bytes of a word
LEVELS = 25             # of the refinement, between logits -6 and 6
UNSURE = 0.4            # added to both counts of a bit


def contexts(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the words and their spaces; the hashed contexts of each;
    its place in its word; and where the words start."""
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    sizes = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    slots, code = np.empty((ORDERS, len(data)), dtype=np.int64), np.zeros(len(data), dtype=np.uint32)
    for order in range(1, ORDERS + 1):
        before = np.where(place >= order, np.roll(data, order), 32).astype(np.uint32)
        code = code * np.uint32(257) + before + np.uint32(1)
        slots[order - 1] = (code * np.uint32(2654435761) >> np.uint32(19)) + (order - 1) * SLOTS
    return data, slots, place, starts


def count(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(slot * 256 + next byte) of each context met, and how often."""
    data, slots, _, _ = contexts(words)
    found = np.bincount((slots * 256 + data).ravel(), minlength=0)
    cells = np.flatnonzero(found)
    return cells, found[cells]


def _squash(x):
    return 1 / (1 + np.exp(-x))


@dataclass
class Speller:
    """Logits of each context's bits (slot, node of the byte's binary tree),
    mixing weights by gate, and the refinement by node and level."""

    logits: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def log10(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word with the space that ends it."""
        if not words:
            return np.zeros(0)
        data, slots, place, starts = contexts(words)
        total, node = np.zeros(len(data)), np.ones(len(data), dtype=np.int64)
        for bit in range(8):
            ones = data >> (7 - bit) & 1
            chance = self._mix(self.logits.take(slots * 256 + node), _gates(place, bit), node)[0]
            total += np.log10(np.where(ones == 1, chance, 1 - chance))
            node = 2 * node + ones
        return np.add.reduceat(total, starts)

    def _mix(self, inputs, gates, node):
        mixed = np.clip(np.einsum("ij,ji->j", inputs, self.weights[gates]), -6, 6)
        level = (mixed + 6) * ((LEVELS - 1) / 12)
        low = np.minimum(level.astype(np.int64), LEVELS - 2)
        part = level - low
        known = self.refined[node, low] * (1 - part) + self.refined[node, low + 1] * part
        return np.clip((_squash(mixed) + known) / 2, 1e-6, 1 - 1e-6), mixed, low, part


def _gates(place: np.ndarray, bit: int) -> np.ndarray:
    return np.minimum(place, PLACES - 1) * 8 + bit


def learn(counts: np.ndarray, words: Iterable[bytes], batch: int = 128, rate: float = 0.005) -> Speller:
    """Fit the mixing online, over ``words`` in order.

    ``counts`` (slot, byte) holds the contexts of all known words.  Each of
    ``words`` is predicted as if it were not among them.
    """
    tree = np.zeros((len(counts), 512), dtype=np.float32)
    tree[:, 256:] = counts
    for node in range(255, 0, -1):
        tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
    right = np.zeros((len(counts), 256), dtype=np.float32)
    right[:, 1:] = tree[:, 3::2]
    both = tree[:, :256]
    logits = np.log((right + UNSURE) / (both - right + UNSURE))
    levels = _squash(np.linspace(-6, 6, LEVELS))
    model = Speller(logits.reshape(-1), np.full((PLACES * 8, ORDERS), 0.3), np.tile(levels, (256, 1)))
    right, both = right.reshape(-1), both.reshape(-1)
    for some in batched(words, batch):
        data, slots, place, _ = contexts(some)
        node = np.ones(len(data), dtype=np.int64)
        for bit in range(8):
            set_ = (data >> (7 - bit) & 1).astype(np.int64)
            cell = slots * 256 + node
            own = np.maximum(right[cell] - set_, 0)
            inputs = np.log((own + UNSURE) / (np.maximum(both[cell] - 1, own) - own + UNSURE))
            gates = _gates(place, bit)
            _, mixed, low, part = model._mix(inputs, gates, node)
            missed, count = set_ - _squash(mixed), len(model.weights)
            slope = np.stack([np.bincount(gates, missed * row, minlength=count) for row in inputs], axis=1)
            model.weights += rate * slope / np.maximum(np.bincount(gates, minlength=count), 1)[:, None]
            nearest = node * LEVELS + low + (part > 0.5)
            refined = model.refined.reshape(-1)     # a view
            refined += np.bincount(nearest, rate * (set_ - refined[nearest]), minlength=len(refined))
            node = 2 * node + set_
        np.clip(model.refined, 1e-5, 1 - 1e-5, out=model.refined)
    return model
