"""Merkle manifests against a plain tree, on small made-up tables."""

from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from trendlens.llm import manifest

SCHEMA = "doc_id bigint, source string, leaf string, claimed string, tree string, block int"   # the last two clash by name


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings level by level."""
    ways, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for way, at in zip(ways, places):
            run = leaves[at - at % 16:at - at % 16 + 16]
            way.append((at % 16, run[:at % 16] + run[at % 16 + 1:]))
        leaves = [digest(*leaves[i:i + 16]) for i in range(0, len(leaves), 16)]
        places = [at // 16 for at in places]
    return leaves[0], ways


def plain(rows):
    """All proofs, worked out in one place."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]))
    trees = [(list(group), source) for source, group in groupby(rows, key=lambda r: r[1])]
    found = [plain_tree([row[2] for row in group]) for group, _ in trees]
    root, above = plain_tree([subroot for subroot, _ in found])
    for (group, _), (subroot, ways), up in zip(trees, found, above):
        for (doc, _, leaf, claimed, *_), way in zip(group, ways):
            folded = claimed
            for place, others in way + up:
                folded = digest(*others[:place], folded, *others[place:])
            siblings = [other for _, others in way + up for other in others]
            yield doc, leaf, subroot, root, digest(*siblings), folded, folded == root


def rows_of(counts):
    """Made-up rows; every seventh is held with another digest."""
    for source, count in counts:
        for i in range(count):
            leaf = digest(str(source), str(i))
            yield (i * 7919 % 10_007, source, leaf, leaf if i % 7 else digest("other"), "x", 0)


@pytest.mark.parametrize("rows", [
    list(rows_of([("web", 4_500), (None, 3), ("", 1), ("é", 17), ("books", 16)])),
    list(rows_of([(f"s{i}", 1 + i % 3) for i in range(40)])),
    list(rows_of([(f"s{i}", 1) for i in range(4_100)])),
    list(rows_of([("only", 1)])),
    [(None, "a", digest("x"), digest("x"), "x", 0)] * 20 + [(5, "a", digest("y"), digest("y"), "x", 0)] * 2,
    [],
])
def test_proofs_equal_a_plain_tree(spark, rows):
    got = manifest.prove(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain(rows) if rows else []))


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_every_node_has_a_place_of_its_own(levels):
    places = [manifest.address(depth, np.arange(16 ** depth), levels) for depth in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range(manifest.tree_size(levels)))


def test_the_layout_keeps_lower_subtrees_together():
    """With four levels, the 16 leaves under a node follow it at once."""
    assert manifest.address(3, np.arange(16, 32), 4).tolist() == list(range(35, 51))
    assert manifest.address(2, np.array([1]), 4).tolist() == [34]


def test_row_digest_by_hand(spark):
    row = spark.createDataFrame([(12, None, "é:-", "")], "a int, b string, c string, d string")
    got = row.select(manifest.row_digest(*(row[c] for c in "abcd"))).first()[0]
    assert got == digest("2:12", "-", "4:é:-", "0:")
