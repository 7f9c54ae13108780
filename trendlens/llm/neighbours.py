"""Nearest neighbours by Euclidean distance, with vantage-point trees.

Vectors are dealt to shards of bounded size.  Each shard builds a tree that
halves its vectors by their distance to a vantage point, and the triangle
inequality tells which halves cannot hold a nearer vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEAF = 64
SHARD_ROWS = 8192       # vectors in a tree, on average
BLOCK_ROWS = 8192       # queries searched together, on average
CELLS = 1 << 22         # numbers held at once while distances are computed


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Distance of every row of ``left`` to every row of ``right``."""
    out = np.empty((len(left), len(right)))
    step = max(1, CELLS // max(1, right.size))
    for start in range(0, len(left), step):
        apart = left[start:start + step, None] - right[None]
        out[start:start + step] = np.sqrt(np.einsum("ijk,ijk->ij", apart, apart))
    return out


class Tree:
    """Vantage-point tree over the rows of ``vectors``, named by ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) > LEAF:
            vantage = self.vectors[rows[len(rows) // 2]][None]
            away = distances(vantage, self.vectors[rows])[0]
            radius = np.median(away)
            near = away <= radius
            if not near.all():
                return vantage, radius, self._build(rows[near]), self._build(rows[~near])
        return rows

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows for each query, nearest
        first, ties by id; rows named like the query (``own``) don't count.

        A half is left out if its least possible distance, times ``factor``,
        exceeds the k-th best so far.  Factor 1 is exact.
        """
        best = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, who):
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                for start in range(0, len(node), SHARD_ROWS):
                    rows = node[start:start + SHARD_ROWS]
                    away = distances(queries[who], self.vectors[rows])
                    away[own[who][:, None] == self.ids[rows]] = np.inf
                    found = np.concatenate([best[who], away], axis=1)
                    ids = np.concatenate([names[who], np.broadcast_to(self.ids[rows], away.shape)], axis=1)
                    order = np.lexsort((ids, found), axis=1)[:, :k]
                    best[who] = np.take_along_axis(found, order, axis=1)
                    names[who] = np.take_along_axis(ids, order, axis=1)
                return
            vantage, radius, inner, outer = node
            away = distances(queries[who], vantage)[:, 0]
            inside = away <= radius
            # Rounding may not drop a vector that lies exactly on the bound.
            gap = np.abs(away - radius) * factor * (1 - 1e-12) - 1e-12
            visit(inner, who[inside])
            visit(outer, who[~inside | (gap <= best[who, -1])])
            visit(inner, who[~inside & (gap <= best[who, -1])])

        visit(self.root, np.arange(len(queries)))
        return names, best


def _search_cell(k: int, factor: float):
    def run(vectors, queries):
        import pyarrow as pa

        def matrix(rows):
            ids = rows.column("vec_id").to_numpy()
            flat = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return ids, flat.astype(np.float64).reshape(len(ids), -1)

        if not len(vectors) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        own, wanted = matrix(queries)
        names, best = Tree(*matrix(vectors)).search(own, wanted, k, factor)
        found = np.isfinite(best)
        return pa.table({"query_id": np.repeat(own, found.sum(axis=1)), "vec_id": names[found], "score": best[found]})
    return run


def _usable(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where("vec_id is not null and embedding is not null").where(
        ~bad & F.exists("embedding", lambda x: x != 0)).withColumn("width", F.size("embedding"))


def _each(count: int) -> Column:
    """A row for each number from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both vec_id,
    embedding): query_id, rank from 1, vec_id, score (the distance).

    Nearest first, ties to the smaller vec_id, a query's own id left out; all
    candidates if there are fewer than ``k``.  Rows without id and vectors
    that are null, empty, all zero or hold a null or non-finite number take no
    part, and only vectors of one length are compared.  A repeated row is a
    candidate each time; of a repeated query id one vector is searched.

    ``factor`` over 1 prunes more than the triangle inequality allows: faster,
    with some neighbours missed.  Every block of queries meets every shard, so
    no task holds more than a shard and a block.
    """
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // BLOCK_ROWS + 1
    wanted = _usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    wanted = wanted.select("vec_id", "embedding", F.size("embedding").alias("width"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                           _each(shards).alias("shard"))
    held = _usable(vectors).select("vec_id", "embedding", "width",
                                   _each(blocks).alias("block"),
                                   F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
    cell = ["width", "shard", "block"]
    found = held.groupBy(cell).cogroup(wanted.groupBy(cell)).applyInArrow(
        _search_cell(k, factor), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
