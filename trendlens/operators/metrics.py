"""Channel, daily and category summaries of cleaned video rows.

All of them are hash aggregations: Spark sums partially inside each task
before the shuffle, so a channel or category holding a large share of the
records costs one partial row per task, not a hot reducer.

A total that leaves 64 bits is NULL; the other groups keep theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.parsing import utc_day

LEADERBOARD_SIZE = 50


def require(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail early, naming the columns a summary needs but the input lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}")


def leaderboard_order() -> list[Column]:
    """Most views first, NULL totals last; ties by title, NULL title first."""
    return [F.col("total_views").desc_nulls_last(), F.col("channel_title").asc_nulls_first()]


def channel_totals(videos: DataFrame) -> DataFrame:
    """Total views and likes per exact channel title (NULL title one group)."""
    require(videos, ["channel_title", "views", "likes"], "channel_totals")
    return videos.groupBy("channel_title").agg(
        F.try_sum("views").alias("total_views"), F.try_sum("likes").alias("total_likes"))


def top_channels(videos: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``k`` titles with the most total views.

    Sort and limit stay adjacent so Spark plans a per-task top-k
    (TakeOrderedAndProject) instead of a global sort.
    """
    return channel_totals(videos).orderBy(*leaderboard_order()).limit(k)


def ranked(df: DataFrame, order: list[Column], limit: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based) by ``order``; with ``limit``, keep that many.

    Only for small inputs (a stored top-k, one row per category): the rank
    window has no partition key.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def leaderboard(top: DataFrame, limit: int = 20) -> DataFrame:
    """Ranks 1..min(limit, rows) of a stored leaderboard."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    return ranked(top, leaderboard_order(), limit).select(
        "rank", "channel_title", "total_views", "total_likes")


def daily_views(videos: DataFrame) -> DataFrame:
    """Views and likes per exact title and UTC publish day."""
    require(videos, ["channel_title", "publish_time_ts", "views", "likes"], "daily_views")
    return (videos.withColumn("date", utc_day("publish_time_ts"))
            .groupBy("channel_title", "date")
            .agg(F.try_sum("views").alias("daily_views"), F.try_sum("likes").alias("daily_likes")))


def category_engagement(videos: DataFrame) -> DataFrame:
    """Plain mean of row engagement and total views per exact category code."""
    require(videos, ["category_id", "engagement", "views"], "category_engagement")
    return videos.groupBy("category_id").agg(
        F.avg("engagement").alias("avg_engagement"), F.try_sum("views").alias("sum_views"))


def category_order() -> list[Column]:
    """Highest mean engagement first, NULL last; ties by code, NULL first."""
    return [F.col("avg_engagement").desc_nulls_last(), F.col("category_id").asc_nulls_first()]


def category_ranking(categories: DataFrame) -> DataFrame:
    """Every category with its rank by mean engagement."""
    return ranked(categories, category_order()).select(
        "rank", "category_id", "avg_engagement", "sum_views")


def category_share(categories: DataFrame) -> DataFrame:
    """Each category's share of the summed mean engagement (pie slice)."""
    total = F.sum("avg_engagement").over(Window.partitionBy())
    share = F.when(total != 0, F.col("avg_engagement") / total)
    return categories.select("category_id", "avg_engagement", share.alias("share"))


def distinct_channels(daily: DataFrame) -> DataFrame:
    """Distinct exact titles of the daily series; case variants stay apart."""
    return daily.select("channel_title").distinct()


def daily_feed(daily: DataFrame) -> DataFrame:
    """Daily rows by title then date (NULL first), with the date as text."""
    return (daily.orderBy(F.col("channel_title").asc_nulls_first(), F.col("date").asc_nulls_first())
            .select("channel_title", F.date_format("date", "yyyy-MM-dd").alias("date"),
                    "daily_views", "daily_likes"))


def daily_totals(daily: DataFrame) -> DataFrame:
    """Views, likes and channel count per publish day over all channels."""
    return daily.groupBy("date").agg(
        F.try_sum("daily_views").alias("total_views"), F.try_sum("daily_likes").alias("total_likes"),
        F.count(F.lit(1)).alias("channels"))


def top_channels_by_country(videos: DataFrame, k: int = 10) -> DataFrame:
    """Per market, the ``k`` titles with the most total views.

    The per-(country, title) totals are aggregated first, so the rank window
    sees one row per title of a market, never the raw records.
    """
    totals = videos.groupBy("country", "channel_title").agg(
        F.try_sum("views").alias("total_views"), F.try_sum("likes").alias("total_likes"))
    w = Window.partitionBy("country").orderBy(*leaderboard_order())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("country", "rank", "channel_title", "total_views", "total_likes"))


def category_engagement_by_country(videos: DataFrame) -> DataFrame:
    """Mean engagement and total views per (country, category code)."""
    return videos.groupBy("country", "category_id").agg(
        F.avg("engagement").alias("avg_engagement"), F.try_sum("views").alias("sum_views"))


def category_by_day(videos: DataFrame) -> DataFrame:
    """Plain mean of row engagement and total views per category code and UTC
    publish day; a missing code or day is a group of its own."""
    require(videos, ["category_id", "publish_time_ts", "engagement", "views"], "category_by_day")
    return videos.groupBy("category_id", utc_day("publish_time_ts").alias("date")).agg(
        F.avg("engagement").alias("avg_engagement"), F.try_sum("views").alias("sum_views"))


def channel_growth(daily: DataFrame) -> DataFrame:
    """Change of each title's daily views since its previous row, and the mean
    change over the last 7 calendar days.

    Days without a row add nothing to the mean.  Both windows share one
    shuffle and sort, and a title has at most one row a day.
    """
    by_day = Window.partitionBy("channel_title").orderBy(F.unix_date("date"))
    change = F.col("daily_views") - F.lag("daily_views").over(by_day)
    return (daily.where("channel_title is not null and date is not null")
            .select("channel_title", "date", "daily_views", change.alias("views_change"))
            .withColumn("views_change_avg_7d", F.avg("views_change").over(by_day.rangeBetween(-6, 0))))
