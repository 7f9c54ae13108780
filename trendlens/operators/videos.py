"""Per-video summaries that count a video once rather than once per day.

A video repeats on every day it trends, so summing its rows counts its
views many times.  These summaries first reduce to one row per video and
market (a partially aggregated hash aggregate), then roll up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.parsing import trending_day
from trendlens.functions.text import name_key, strip_space


def video_trending_summary(videos: DataFrame) -> DataFrame:
    """Per (video_id, country): first and last trending day, distinct days,
    record count and peak views."""
    day = trending_day("trending_date")
    return (videos.withColumn("_day", day).groupBy("video_id", "country")
            .agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
                 F.countDistinct("_day").alias("days"), F.count(F.lit(1)).alias("records"),
                 F.max("views").alias("peak_views")))


def channel_reach(videos: DataFrame) -> DataFrame:
    """Per channel: distinct (video, market) pairs and the sum of each pair's
    peak views."""
    peaks = (videos.where(F.col("channel_title").isNotNull() & F.col("video_id").isNotNull())
             .groupBy("channel_title", "video_id", "country")
             .agg(F.max("views").alias("_peak")))
    return peaks.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("videos"), F.try_sum("_peak").alias("reach_views"))


def channel_readings(videos: DataFrame) -> DataFrame:
    """(channel_title, video_id, trending_day, views): each video's highest
    count of the day over all markets."""
    return (videos.withColumn("trending_day", trending_day("trending_date"))
            .where("channel_title is not null and views is not null and trending_day is not null")
            .groupBy("channel_title", "video_id", "trending_day").agg(F.max("views").alias("views")))


def reading_gains(readings: DataFrame) -> DataFrame:
    """Each reading's views gained since the video's previous one (NULL for the
    first)."""
    before = F.lag("views").over(Window.partitionBy("channel_title", "video_id").orderBy("trending_day"))
    return readings.select("channel_title", "video_id", "trending_day", (F.col("views") - before).alias("gain"))


def gained_by_day(gains: DataFrame) -> DataFrame:
    """Per channel and trending day: videos read that day and views gained."""
    return gains.groupBy("channel_title", "trending_day").agg(
        F.count(F.lit(1)).alias("videos"), F.try_sum("gain").alias("gained_views"))


def channel_views_gained(videos: DataFrame) -> DataFrame:
    """Per channel and trending day: videos read that day, and the views they
    gained since their previous reading.  A day with only first readings has a
    NULL gain."""
    return gained_by_day(reading_gains(channel_readings(videos)))


def market_spread(videos: DataFrame) -> DataFrame:
    """Per ordered pair of markets: videos that trended in the first one on an
    earlier day than in the second, and the mean number of days between.

    A video's markets meet in one row; there are as many at most as markets.
    """
    starts = (video_trending_summary(videos).where("country is not null and first_day is not null")
              .groupBy("video_id").agg(F.collect_list(F.struct("country", "first_day")).alias("_markets"))
              .select("_markets", F.explode("_markets").alias("_from")))
    later = F.filter("_markets", lambda market: market["first_day"] > F.col("_from.first_day"))
    return (starts.select("_from", F.explode(later).alias("_to"))
            .groupBy(F.col("_from.country").alias("from_country"), F.col("_to.country").alias("to_country"))
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.avg(F.datediff("_to.first_day", "_from.first_day")).alias("mean_lag_days")))


def _tags(text: Column) -> Column:
    """Distinct lower-case tags of a '|'-separated list of quoted tags."""
    tags = F.transform(F.split(text, r"\|"), lambda tag: F.lower(F.regexp_replace(strip_space(tag), r'^"|"\z', "")))
    return F.array_distinct(F.filter(tags, lambda tag: ~tag.isin("", "[none]")))


def tag_performance(videos: DataFrame) -> DataFrame:
    """Per tag: distinct videos and channels, and the sum of each video's peak
    views over all markets and days.

    A record gives one row for its video and one for its channel, so that one
    grouping makes both distinct and no tag's records meet in one task.
    """
    uses = F.expr("array(named_struct('is_video', true, 'key', video_id, 'views', views), "
                  "named_struct('is_video', false, 'key', channel_title, 'views', cast(null as bigint)))")
    distinct = (videos.select(F.explode(_tags(F.col("tags"))).alias("tag"), uses.alias("_uses"))
                .select("tag", F.inline("_uses")).where("key is not null")
                .groupBy("tag", "is_video", "key").agg(F.max("views").alias("_peak")))
    return distinct.groupBy("tag").agg(
        F.count_if("is_video").alias("videos"), F.count_if(~F.col("is_video")).alias("channels"),
        F.try_sum("_peak").alias("reach_views"))


def channel_directory(videos: DataFrame) -> DataFrame:
    """One row per real channel: titles that differ only in case or surrounding
    white space, with the usual spelling, distinct videos and totals.

    As for tags, one grouping makes spellings and videos distinct.
    """
    parts = F.expr("array(named_struct('is_title', true, 'value', channel_title, 'views', views, 'likes', likes), "
                   "named_struct('is_title', false, 'value', video_id, 'views', null, 'likes', null))")
    distinct = (videos.where("channel_title is not null")
                .select(name_key("channel_title").alias("channel_key"), F.inline(parts)).where("value is not null")
                .groupBy("channel_key", "is_title", "value")
                .agg(F.count(F.lit(1)).alias("_rows"), F.try_sum("views").alias("_views"), F.try_sum("likes").alias("_likes")))
    usual = F.min_by("value", F.when(F.col("is_title"), F.struct(-F.col("_rows"), F.col("value"))))
    return distinct.groupBy("channel_key").agg(
        usual.alias("channel_title"), F.count_if("is_title").alias("spellings"),
        F.count_if(~F.col("is_title")).alias("videos"), F.try_sum("_views").alias("total_views"),
        F.try_sum("_likes").alias("total_likes"))


def video_catalogue(videos: DataFrame) -> DataFrame:
    """One row per video.  Title, channel, category and publish time are those
    on most of its rows, each chosen on its own; missing and blank values don't
    count, and ties go to the least value."""
    def usual(name: str) -> Column:
        text = strip_space(F.col(name))
        return F.mode(F.when(text != "", text), True).alias(name)

    day = trending_day("trending_date")
    return (videos.where("video_id is not null").withColumn("_day", day).groupBy("video_id")
            .agg(usual("title"), usual("channel_title"), usual("category_id"),
                 F.mode("publish_time_ts", True).alias("published_at"),
                 F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
                 F.count_distinct("country").alias("countries"), F.max("views").alias("peak_views")))


def publish_timing(videos: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per market, weekday (1 is Monday) and hour of publishing in the session's
    time zone: videos, median days until they trended, and median peak views."""
    trended = video_trending_summary(videos).where("country is not null and first_day is not null")
    published = catalogue.where("published_at is not null").select("video_id", "published_at")
    return (trended.join(published, "video_id")
            .groupBy("country", (F.weekday("published_at") + 1).alias("weekday"), F.hour("published_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.median(F.datediff("first_day", F.to_date("published_at"))).alias("median_days_to_trend"),
                 F.median("peak_views").alias("median_peak_views")))
