"""Dashboard tables: labelled leaderboard, category table, chart timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.labels import count_label, percent_label
from trendlens.operators.metrics import category_order, category_share, leaderboard, ranked


def count_labels(totals: DataFrame) -> DataFrame:
    """Compact label (K, M) for every channel's total views."""
    return totals.select("channel_title", "total_views",
                         count_label("total_views").alias("views_label"))


def percent_labels(shares: DataFrame) -> DataFrame:
    """Engagement (two decimals) and pie share (one decimal) as percent text."""
    return shares.select("category_id",
                         percent_label("avg_engagement", 2).alias("engagement_pct"),
                         percent_label("share", 1).alias("share_pct"))


def leaderboard_report(top: DataFrame, limit: int = 20) -> DataFrame:
    """Top ``limit`` of the stored leaderboard with a views label."""
    return leaderboard(top, limit).withColumn("views_label", count_label("total_views"))


def category_report(categories: DataFrame) -> DataFrame:
    """Category table: display name, engagement percent and pie share."""
    shares = ranked(category_share(categories), category_order())
    return shares.select(
        "rank",
        F.when(F.col("category_id").isNotNull(),
               F.concat(F.lit("Category "), F.col("category_id"))).alias("label"),
        percent_label("avg_engagement", 2).alias("engagement_pct"),
        percent_label("share", 1).alias("share_pct"))


def timeline(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per forecast channel: its daily views as actual values, then its
    forecast as predicted values; equal dates are not merged."""
    channels = forecasts.select("channel_title").distinct()
    actual = (daily.join(channels, "channel_title", "left_semi")
              .select("channel_title", F.date_format("date", "yyyy-MM-dd").alias("date"),
                      F.col("daily_views").alias("actual"),
                      F.lit(None).cast("double").alias("predicted")))
    predicted = forecasts.select(
        "channel_title", F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.lit(None).cast("bigint").alias("actual"), F.col("predicted_views").alias("predicted"))
    return actual.unionByName(predicted)


def chart_feed(daily: DataFrame, points: int = 30) -> DataFrame:
    """Each title's daily rows, thinned to ``points`` that keep the visible
    shape of the line.

    The first and the last row stay.  Those between form equal buckets, and of
    each the row stays that spans the largest triangle with the row kept before
    it and the mean of the next bucket; ties go to the earliest.  Titles with
    no more than ``points`` rows keep all.  A title's rows are bounded by its
    publish days, so they meet in one array.
    """
    buckets = points - 2
    rows = daily.where("channel_title is not null and date is not null and daily_views is not null").groupBy(
        "channel_title").agg(F.sort_array(F.collect_list(F.struct("date", "daily_views"))).alias("_rows"))
    last = F.size("_rows") - 1

    def views(at: Column) -> Column:
        return F.get("_rows", at)["daily_views"].cast("double")

    def first_of(bucket: Column) -> Column:
        return (F.lit(1) + F.floor(bucket * (last - 1) / buckets)).cast("int")

    def keep(kept: Column, bucket: Column) -> Column:
        before = F.element_at(kept, -1)
        low, high = first_of(bucket + 1), F.when(bucket == buckets - 1, last).otherwise(first_of(bucket + 2) - 1)
        low = F.least(low, last)
        mean = F.aggregate(F.sequence(low, high), F.lit(0.0), lambda total, at: total + views(at)) / (high - low + 1)
        across = (low + high) / 2 - before

        def area(at: Column) -> Column:
            return F.abs(across * (views(at) - views(before)) - (at - before) * (mean - views(before)))

        areas = F.transform(F.sequence(first_of(bucket), first_of(bucket + 1) - 1),
                            lambda at: F.struct(area(at).alias("area"), at.alias("at")))
        largest = F.array_max(F.transform(areas, lambda each: each["area"])) * (1 - 1e-9)
        return F.concat(kept, F.array(F.filter(areas, lambda each: each["area"] >= largest)[0]["at"]))

    inner = F.aggregate(F.sequence(F.lit(0), F.lit(buckets - 1)), F.array(F.lit(0)), keep)
    chosen = F.when(F.size("_rows") <= points, F.sequence(F.lit(0), last)).otherwise(F.concat(inner, F.array(last)))
    return rows.select("channel_title", F.explode(F.transform(chosen, lambda at: F.get("_rows", at))).alias("_row")).select(
        "channel_title", "_row.date", "_row.daily_views")
