"""Keep the stored tables current by ingesting only new export files.

Every run adds the files that no finished run has ingested.  Their videos
become a storage partition of their own, and the summaries are kept as sums
that merge: a run adds the sums of its new records to the stored ones, and
writes only the channels, days and categories that the records touch.  The last
thing a run writes is its entry in the ledger of ingested files.  One that broke
off has none, so it starts again and replaces what it had written.  One run at a
time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trendlens.functions.parsing import utc_day
from trendlens.operators.clean import clean_videos
from trendlens.operators.metrics import LEADERBOARD_SIZE, leaderboard_order
from trendlens.sources import keyed_store
from trendlens.sources.csv_exports import header_columns, parse_exports
from trendlens.sources.tables import table_path, write_table, write_videos

LEDGER = "file_id bigint, number bigint"
REPORT = "run string, table_name string, row_count bigint, views_total bigint"

# Each summary's keys and the sums it is made of.
SUMS = {
    "channel_totals": (["channel_title"], ["total_views", "total_likes"]),
    "daily_views": (["channel_title", "date"], ["daily_views", "daily_likes"]),
    "category_totals": (["category_id"], ["records", "engaged", "engagement", "sum_views"]),
}


def _sums(videos: DataFrame, name: str) -> DataFrame:
    """The sums of new records alone."""
    views, likes = F.try_sum("views"), F.try_sum("likes")
    if name == "channel_totals":
        return videos.groupBy("channel_title").agg(views.alias("total_views"), likes.alias("total_likes"))
    if name == "daily_views":
        return videos.groupBy("channel_title", utc_day("publish_time_ts").alias("date")).agg(
            views.alias("daily_views"), likes.alias("daily_likes"))
    return videos.groupBy("category_id").agg(
        F.count("*").alias("records"), F.count("engagement").alias("engaged"),
        F.sum("engagement").alias("engagement"), views.alias("sum_views"))


def _add_sums(new: DataFrame, path: str, keys: list[str], columns: list[str], number: int) -> None:
    """Add ``new`` to the sums stored by earlier runs, for its keys only."""
    if number:
        earlier = keyed_store.read(new.sparkSession, path, new.schema, keys, before=number, only=new)
        new = earlier.union(new).groupBy(*keys).agg(*(F.try_sum(name).alias(name) for name in columns))
    keyed_store.replace_keys(new, path, number)


def stored_sums(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current sums of one of SUMS below ``root``."""
    path = f"{root}/{name}"
    schema = spark.read.parquet(path).drop("save").schema
    return keyed_store.read(spark, path, schema, SUMS[name][0])


def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Mean engagement and total views per category, from the stored sums."""
    return stored_sums(spark, root, "category_totals").select(
        "category_id", F.when(F.col("engaged") > 0, F.col("engagement") / F.col("engaged")).alias("avg_engagement"),
        "sum_views")


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(f"{root}/ingested").select("file_id", "number")
    except AnalysisException:   # nothing ingested yet
        return spark.createDataFrame([], LEDGER)


def refresh(files: DataFrame, root: str, run: str) -> DataFrame:
    """Ingest those of ``files`` that no finished run has, and bring the tables
    below ``root`` up to date: videos, top_channels, daily_views and
    category_engagement.

    Returns (run, table_name, row_count, views_total) of each whole table after
    the run; no rows if there was no new file.
    """
    spark, ledger = files.sparkSession, _ledger(files.sparkSession, root)
    last = ledger.agg(F.max("number")).first()[0]
    number = 0 if last is None else last + 1
    new = files.select("file_id").join(ledger, "file_id", "left_anti")
    if new.isEmpty():
        return spark.createDataFrame([], REPORT)
    fresh = files.join(new, "file_id", "left_semi")
    part = f"{table_path(root, 'videos')}/run={number}"
    write_videos(clean_videos(parse_exports(fresh, header_columns(fresh), keep=())), part)
    videos = spark.read.parquet(part)
    for name, (keys, columns) in SUMS.items():
        _add_sums(_sums(videos, name), f"{root}/{name}", keys, columns, number)
    totals = stored_sums(spark, root, "channel_totals")
    write_table(totals.orderBy(*leaderboard_order()).limit(LEADERBOARD_SIZE), root, "top_channels")
    write_table(category_engagement(spark, root), root, "category_engagement")
    counted = {"videos": (stored_sums(spark, root, "category_totals"), F.sum("records"), "sum_views"),
               "top_channels": (spark.read.parquet(table_path(root, "top_channels")), F.count("*"), "total_views"),
               "daily_views": (stored_sums(spark, root, "daily_views"), F.count("*"), "daily_views"),
               "category_engagement": (spark.read.parquet(table_path(root, "category_engagement")), F.count("*"), "sum_views")}
    rows = [(run, name, *df.agg(count, F.try_sum(views)).first()) for name, (df, count, views) in counted.items()]
    new.select("file_id", F.lit(number).cast("bigint").alias("number")).write.mode("overwrite").parquet(
        f"{root}/ingested/run={number}")
    return spark.createDataFrame(rows, REPORT)
