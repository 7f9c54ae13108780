"""Exact duplicates, with frequent texts resolved before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
TRACKED = 512       # digests a task's Misra-Gries sketch holds at most
MERGES = 32         # tasks that share the merging of sketches
FREQUENT = 2048     # a digest is frequent if it holds over 1/FREQUENT of all rows

# The same answer as plain SQL over the documents table.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM digests WINDOW best AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id NULLS LAST)
"""


def _frequent(digests: DataFrame) -> DataFrame:
    """(text_sha256, best, group_size) of every digest that the sketches
    report and an exact count confirms: FREQUENT rows at most."""
    share = F.pmod(F.spark_partition_id(), F.lit(MERGES))
    item = F.xxhash64("text_sha256")
    reported = (digests.groupBy(share.alias("share"))
                .agg(F.call_function("approx_top_k", item, F.lit(TRACKED), F.lit(TRACKED)).alias("top"))
                .select(F.explode("top.item").alias("item")).distinct())
    least = digests.count() / FREQUENT
    return (digests.join(F.broadcast(reported), item == F.col("item"), "left_semi")
            .groupBy("text_sha256").agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
            .where(F.col("group_size") > F.greatest(F.lit(least), F.lit(1))))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays of each group of equal texts.

    ``docs`` has doc_id and text.  Texts are equal if they are identical
    without ASCII white space; null counts as empty.  The row with the most
    code points stays, then the smallest doc_id (a missing one last), then
    any one of identical rows.  Returns one row per document: doc_id,
    keep_id, group_size, kept, text_sha256.

    Misra-Gries sketches name the digests that may be frequent, an exact
    count confirms them, and their winners are broadcast (at most FREQUENT
    rows), so a group that holds a large share of all rows is never
    shuffled.  All other digests meet in an ordinary shuffle.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = staged(docs.select(
        F.col("doc_id").cast("bigint"),
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
        F.struct((-F.char_length(text)).alias("chars"), F.col("doc_id").isNull().alias("no_id"),
                 F.col("doc_id").cast("bigint").alias("doc_id"), F.monotonically_increasing_id().alias("row")).alias("rank")),
        "digests")
    winners = staged(_frequent(digests), "winners")
    known = digests.join(F.broadcast(winners), "text_sha256", "left")
    group = Window.partitionBy("text_sha256")
    rest = known.where("best is null").withColumn("best", F.min("rank").over(group)).withColumn(
        "group_size", F.count("*").over(group))
    return known.where("best is not null").unionByName(rest).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("rank.row") == F.col("best.row")).alias("kept"), "text_sha256")
