"""Summary tables kept current from a stream of raw trending records.

Totals are Structured Streaming aggregations whose running state lives in
the query's checkpoint.  In update mode each micro-batch emits the complete
current totals of the keys it changed, and those rows replace the stored
rows of the same keys (a keyed store appends them under the batch's number).
Because a batch always carries full totals, replaying a batch after
a failure writes the same rows again: nothing is double counted.  Every
record counts however late it arrives (no watermark drops it); the state is
one row per key, the size of the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.parsing import utc_day
from trendlens.operators.clean import clean_videos
from trendlens.operators.metrics import leaderboard_order, LEADERBOARD_SIZE
from trendlens.operators.videos import channel_readings, gained_by_day, reading_gains
from trendlens.sources import keyed_store
from trendlens.streaming.sources import run_until_caught_up


def _upsert_into(path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed_store.replace_keys(batch, path, batch_id)
    return apply


def channel_totals_stream(raw_stream: DataFrame, totals_path: str, checkpoint: str,
                          top_path: str | None = None) -> None:
    """Maintain per-title view and like totals at ``totals_path``; with
    ``top_path``, also replace the top-50 leaderboard there after each batch
    (ranked over the full stored totals, so a title that re-enters the top
    is ranked by its whole total)."""
    totals = clean_videos(raw_stream).groupBy("channel_title").agg(
        F.try_sum("views").alias("total_views"), F.try_sum("likes").alias("total_likes"))
    upsert = _upsert_into(totals_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        if top_path:
            stored = keyed_store.read(batch.sparkSession, totals_path, batch.schema, ["channel_title"])
            top = stored.orderBy(*leaderboard_order()).limit(LEADERBOARD_SIZE)
            top.write.mode("overwrite").parquet(top_path)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def daily_views_stream(raw_stream: DataFrame, daily_path: str, checkpoint: str) -> None:
    """Maintain views and likes per title and UTC publish day at
    ``daily_path``, merging each batch by (channel_title, date)."""
    daily = (clean_videos(raw_stream).withColumn("date", utc_day("publish_time_ts"))
             .groupBy("channel_title", "date")
             .agg(F.try_sum("views").alias("daily_views"), F.try_sum("likes").alias("daily_likes")))
    writer = daily.writeStream.outputMode("update").foreachBatch(
        _upsert_into(daily_path))
    run_until_caught_up(writer, checkpoint)


def category_engagement_stream(raw_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the category table (mean engagement, total views per code)
    current, replacing it after each batch.  Categories are a small fixed
    code list, so complete mode re-emits all of them cheaply."""
    cats = clean_videos(raw_stream).groupBy("category_id").agg(
        F.avg("engagement").alias("avg_engagement"), F.try_sum("views").alias("sum_views"))

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    run_until_caught_up(cats.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def trending_day_counts(raw_stream: DataFrame, out_path: str, checkpoint: str,
                        lateness: str = "2 days") -> None:
    """Records per market and trending day, finalised once the stream has
    seen days ``lateness`` later; records for a day already finalised are
    dropped.  Results are appended through the exactly-once file sink."""
    from trendlens.functions.parsing import trending_day

    days = (raw_stream.withColumn("trending_day", trending_day("trending_date"))
            .where(F.col("trending_day").isNotNull())
            .withColumn("_at", F.col("trending_day").cast("timestamp"))
            .withWatermark("_at", lateness)
            .groupBy("country", "trending_day", "_at")
            .agg(F.count(F.lit(1)).alias("records"))
            .select("country", "trending_day", "records"))
    writer = days.writeStream.outputMode("append").format("parquet").option("path", out_path)
    run_until_caught_up(writer, checkpoint)


def channel_views_gained_stream(raw_stream: DataFrame, root: str, checkpoint: str) -> None:
    """Keep the views that channels' videos gain per trending day current at
    ``root``/gained, a keyed store of (channel_title, trending_day).

    A video's reading of a day is its highest count; the stream's state holds
    all of them, so a repeated record changes nothing and a late one raises,
    adds or splits a gain.  Each batch stores the readings that it changed,
    works out the gains of just these videos again, and sums up the days on
    which one of them has a reading.  All three are keyed stores saved under the
    batch's number, so a batch that runs twice gives the same rows.
    """
    readings = channel_readings(clean_videos(raw_stream))
    video, table = ["channel_title", "video_id", "trending_day"], ["channel_title", "trending_day"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed_store.replace_keys(batch, f"{root}/readings", batch_id)
        changed = spark.read.parquet(f"{root}/readings/save={batch_id}")
        known = keyed_store.read(spark, f"{root}/readings", batch.schema, video, only=changed.drop("trending_day"))
        keyed_store.replace_keys(reading_gains(known), f"{root}/gains", batch_id)
        gains = spark.read.parquet(f"{root}/gains/save={batch_id}")
        days = keyed_store.read(spark, f"{root}/gains", gains.schema, video, only=gains.drop("video_id"))
        keyed_store.replace_keys(gained_by_day(days), f"{root}/gained", batch_id)

    run_until_caught_up(readings.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
