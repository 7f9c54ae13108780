"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found through deletion variants: the
64 bits are cut into few enough segments that one of them differs by at most
one bit, each segment is indexed once per bit with that bit deleted, and an
equality join on these entries meets every close pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.components import components
from trendlens.llm.staging import staged, utf8

WIDTH = 64
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text.

    Words are runs of anything but ASCII white space, ASCII letters in lower
    case; features are runs of ``shingle_words`` words, repeats included (the
    whole text where it has fewer words).  A bit is set where over half of
    the features' XXH64 values have it.  A text without words gives 0.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), seed) for run in runs), dtype="<u8", count=count)
    ones = np.zeros(WIDTH, dtype=np.int64)
    for start in range(0, count, BLOCK):
        block = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint BIGINT) for every row of ``docs`` (doc_id, text)."""
    def run(batches):
        import pyarrow as pa

        for batch, texts in utf8(batches):
            found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one must differ by
    at most one bit when all of them differ by ``max_distance``."""
    count = max_distance // 2 + 1
    cuts = [WIDTH * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _variants(segments: list[tuple[int, int]]) -> Column:
    """Index entries of a fingerprint: each segment with one bit deleted, for
    every bit, packed with the number of that bit."""
    deleted = []
    for low, width in segments:
        for bit in range(low, low + width):
            mask = ((1 << width) - 1) << low & ~(1 << bit)
            value = F.shiftrightunsigned(F.col("fingerprint").bitwiseAND(_signed(mask)), low)
            deleted.append(F.struct(F.lit(bit).alias("bit"), value.alias("rest")))
    return F.array(*deleted)


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("bigint")


def _entries(prints: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    """``prints`` with a row for each of their index entries (bit, rest)."""
    return prints.select("*", F.explode(_variants(segments)).alias("entry")).select(*prints.columns, "entry.bit", "entry.rest")


def hub_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """(a, b): of all ``prints`` that share an index entry, each is linked to
    the one with the lowest node, if they differ in ``max_distance`` bits at
    most.  There are no more links than entries, however alike the prints."""
    hub = F.min(F.struct("node", "fingerprint")).over(Window.partitionBy("bit", "rest"))
    return _entries(prints, _segments(max_distance)).withColumn("hub", hub).where(
        (F.col("node") > F.col("hub.node")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub.fingerprint")))
                                               <= max_distance)).select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()


def links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """(a, b) for all pairs of ``prints`` (node, fingerprint, group; distinct
    fingerprints) in different groups that differ in 1 to ``max_distance``
    bits, each pair of groups once.

    Two such fingerprints agree in some segment but for one bit at most, so
    they share the entry with that bit deleted.  Only entries that several
    groups share are joined.  The join condition checks the whole distance:
    candidates are never written out.
    """
    shared = Window.partitionBy("bit", "rest")
    entries = _entries(prints, _segments(max_distance)).withColumn("several", F.min("group").over(shared)
                                                                   < F.max("group").over(shared)).where("several")
    entries = entries.drop("several", "node")
    other = entries.toDF("fingerprint_b", "b", "bit_b", "rest_b")
    apart = F.col("fingerprint").bitwiseXOR(F.col("fingerprint_b"))
    return entries.join(other, (F.col("bit") == F.col("bit_b")) & (F.col("rest") == F.col("rest_b"))
                        & (F.col("group") < F.col("b")) & (F.bit_count(apart) <= max_distance)
                        ).select(F.col("group").alias("a"), "b").distinct()


def groups_of(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """``prints`` (node, fingerprint) with their group: the lowest node that is
    reached over steps of at most ``max_distance`` bits.

    Prints are first grouped around hubs, which takes few links; then only
    prints of different groups are compared.
    """
    def grouped(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
        return rows.join(found.withColumnRenamed("node", "_node"), F.col(key) == F.col("_node"), "left").select(
            "node", "fingerprint", F.coalesce("component", key).alias("group"))

    near_hubs = staged(grouped(prints, "node", components(hub_links(prints, max_distance))), "hubs")
    return grouped(near_hubs, "group", components(links(near_hubs, max_distance)))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through
    others, by at most ``max_distance`` differing bits.

    ``docs`` has doc_id and text; returns one row per document: doc_id,
    fingerprint (16 hex digits) and component_id, the lowest doc_id of the
    group.  Null, empty and blank texts have fingerprint zero and are linked
    like any other.  A row without doc_id keeps its fingerprint and gets the
    group of its fingerprint, null if no row with an id has that fingerprint.
    Repeated rows are each returned.

    Equal fingerprints are grouped first, so exact copies cost one index
    entry however many there are.
    """
    rows = staged(fingerprints(docs, shingle_words), "fingerprints")
    prints = staged(rows.where("doc_id is not null").groupBy("fingerprint")
                    .agg(F.min("doc_id").alias("node")), "prints")
    groups = groups_of(prints, max_distance).select("fingerprint", F.col("group").alias("component_id"))
    return rows.join(groups, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
