"""A Merkle manifest of a table, and a proof for each of its rows.

Rows are leaves of one tree for each group of them, and the groups' roots are
leaves of the tree above.  Each node is the digest of up to FANOUT nodes below
it.  Trees are cut into aligned blocks of LEVELS levels, which tasks build and
read on their own; the roots of a tree's blocks are the leaves of its next ones.

Within a block, nodes are stored in the van Emde Boas layout: the levels are
split in half, the upper half comes first as one subtree, then each subtree of
the lower half, and every part is laid out the same way.  Nodes that are close
in the tree are thus close in memory, however large a cache line is.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.staging import staged

FANOUT = 16
LEVELS = 4                          # of a block, its leaves included
LEAVES = FANOUT ** (LEVELS - 1)     # of a block

BLOCKS = "tree string, block bigint, levels int, nodes binary, root string"
# The way up from a node: at each level its place among its siblings, and their digests.
ABOVE = "tree string, block bigint, path array<struct<place: int, siblings: string>>, subroot string, root string"
PROVED = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def row_digest(*values: Column) -> Column:
    """SHA-256, in hex, of values as text: each as its number of UTF-8 bytes,
    a colon and the value, or as a dash if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.when(text.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts)), 256)


def tree_size(levels: int) -> int:
    """Nodes of a full tree."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes with these numbers at ``depth`` (0 is the root) stand in
    the layout of a tree with ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(depth, index, top)
    width = FANOUT ** (depth - top)     # nodes at this depth in each lower subtree
    return tree_size(top) + index // width * tree_size(levels - top) + address(
        depth - top, index % width, levels - top)


def lay_out(leaves: list[str], levels: int) -> np.ndarray:
    """The nodes above ``leaves``, all in their places."""
    nodes = np.zeros(tree_size(levels), dtype="S64")
    nodes[address(levels - 1, np.arange(len(leaves)), levels)] = leaves
    count = len(leaves)
    for depth in range(levels - 2, -1, -1):
        below = nodes[address(depth + 1, np.arange(count), levels)].tobytes()
        found = [sha256(below[at:at + 64 * FANOUT]).hexdigest() for at in range(0, len(below), 64 * FANOUT)]
        count = len(found)
        nodes[address(depth, np.arange(count), levels)] = found
    return nodes


def siblings(nodes: np.ndarray, levels: int, count: int) -> list[list[tuple[int, str]]]:
    """For each of the ``count`` leaves, level by level up to the root: its
    place among the nodes under the same parent, and the others' digests."""
    paths, index = [[] for _ in range(count)], np.arange(count)
    for depth in range(levels - 1, 0, -1):
        level = nodes[address(depth, np.arange(index[-1] + 1), levels)].tobytes().decode()
        for path, at in zip(paths, index.tolist()):
            start = at - at % FANOUT
            path.append((at % FANOUT, level[64 * start:64 * at] + level[64 * (at + 1):64 * (start + FANOUT)]))
        index = index // FANOUT
    return paths


def fold(digest: str, path: list[tuple[int, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for place, others in path:
        digest = sha256((others[:64 * place] + digest + others[64 * place:]).encode()).hexdigest()
    return digest


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their number within ``tree`` in this order, the ``total``
    of the tree, and their ``block``.

    Rows are sorted across tasks, so that no tree, however large, meets in
    one; tasks then only need to know how many rows of a tree come before.
    """
    spread = rows.withColumn("copy", F.monotonically_increasing_id())   # parts rows that are alike
    placed = staged(spread.repartitionByRange("tree", *order, "copy").sortWithinPartitions("tree", *order, "copy")
                    .drop("copy").withColumn("row", F.monotonically_increasing_id())
                    .withColumn("part", F.spark_partition_id()), "leaves")
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    shift = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    parts = parts.select("tree", "part", shift.alias("shift"), F.sum("rows").over(tree).alias("total"))
    number = F.col("row") + F.col("shift")
    return placed.join(parts, ["tree", "part"]).withColumn("number", number).withColumn(
        "block", F.floor(number / LEAVES)).drop("part", "row", "shift")


def _build(rows):
    """All leaves of one block to a row with its nodes."""
    import pyarrow as pa

    rows = rows.sort_by("number")
    total, levels = rows["total"][0].as_py(), 1
    while levels < LEVELS and FANOUT ** (levels - 1) < total:
        levels += 1
    nodes = lay_out(rows["digest"].to_pylist(), levels)
    return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "levels": pa.array([levels], pa.int32()),
                     "nodes": pa.array([nodes.tobytes()], pa.binary()), "root": [nodes[0].decode()]})


def _layers(leaves: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """(leaves, blocks) from the bottom up, until each tree is one block.

    ``leaves`` has tree, number, total, block and digest.  A layer has
    1/LEAVES of the rows of the one below it.
    """
    layers, most = [], leaves.agg(F.max("total")).first()[0] or 0
    while True:
        built = staged(leaves.select("tree", "number", "total", "block", "digest").groupBy("tree", "block")
                       .applyInArrow(_build, BLOCKS), "blocks")
        layers.append((leaves, built))
        if most <= LEAVES:
            return layers
        most = -(-most // LEAVES)
        totals = leaves.groupBy("tree").agg(F.ceil(F.max("total") / LEAVES).alias("total"))
        leaves = built.join(totals, "tree").select(
            "tree", F.col("block").alias("number"), "total", F.floor(F.col("block") / LEAVES).alias("block"),
            F.col("root").alias("digest"), F.col("tree").alias("below_tree"), F.col("block").alias("below_block"))


def _ways_up(leaves, block):
    """Each leaf's row with its whole way to the root."""
    upper = [(step["place"], step["siblings"]) for step in block["path"]]
    nodes = np.frombuffer(block["nodes"], dtype="S64")
    rows = leaves.sort_by("number").to_pylist()
    for row, path in zip(rows, siblings(nodes, block["levels"], len(rows))):
        yield row, path + upper


def _descend(leaves, blocks):
    """The ways up from one block's leaves, which are roots of blocks below.
    Where they are roots of sources (their tree has no name), they are noted."""
    import pyarrow as pa

    block, text = blocks.to_pylist()[0], pa.string()
    rows = [{"tree": row["below_tree"], "block": row["below_block"],
             "path": [{"place": place, "siblings": others} for place, others in path],
             "subroot": block["subroot"] if row["tree"] else row["digest"], "root": block["root"]}
            for row, path in _ways_up(leaves, block)]
    return pa.Table.from_pylist(rows, schema=pa.schema({
        "tree": text, "block": pa.int64(), "path": pa.list_(pa.struct({"place": pa.int32(), "siblings": text})),
        "subroot": text, "root": text}))


def _prove(leaves, blocks):
    """One block's leaves to their proofs, and what follows from the claims."""
    import pyarrow as pa

    block, rows = blocks.to_pylist()[0], []
    for row, path in _ways_up(leaves, block):
        folded = fold(row["claimed"], path)
        rows.append((row["doc_id"], row["digest"], block["subroot"], block["root"],
                     sha256("".join(others for _, others in path).encode()).hexdigest(), folded,
                     folded == block["root"]))
    names = [field.split()[0] for field in PROVED.split(", ")]
    return pa.table({name: pa.array(column, pa.int64() if name == "doc_id" else None)
                     for name, column in zip(names, zip(*rows))})


def prove(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check what is claimed against it.

    ``rows`` has doc_id, source, leaf (the row's digest as published) and
    claimed (the digest of the row as someone holds it).  The rows of a source
    form a tree in the order of doc_id (null first, then by leaf); the sources'
    roots form the tree above in the order of source (null first, bytewise).  A
    single node is its own root.  Returns for every row, repeated ones too:
    doc_id, leaf, subroot (of its source), root, proof_sha256 (digest of all
    siblings on the way up), folded_root (what follows from the claimed digest
    and those siblings) and verified.  No rows give no rows.
    """
    # Trees have a name that is never null and keeps the order of sources.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0"))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col("doc_id").cast("bigint"), F.col("leaf").alias("digest"),
                                   "claimed"), ["doc_id", "digest"])
    lower = _layers(leaves)
    roots = lower[-1][1].select(F.lit("").alias("tree"), F.col("tree").alias("below_tree"),
                                F.col("block").alias("below_block"), F.col("root").alias("digest"))
    upper = _layers(_numbered(roots, ["below_tree"]))
    above = upper[-1][1].select("tree", "block", F.expr("cast(array() as array<struct<place: int, siblings: string>>)")
                                .alias("path"), F.lit(None).cast("string").alias("subroot"), "root")
    for nodes, blocks in [*reversed(upper), *reversed(lower)]:
        known = blocks.drop("root").join(above, ["tree", "block"]).groupBy("tree", "block")
        if nodes is leaves:
            return nodes.groupBy("tree", "block").cogroup(known).applyInArrow(_prove, PROVED)
        above = staged(nodes.groupBy("tree", "block").cogroup(known).applyInArrow(_descend, ABOVE), "above")
