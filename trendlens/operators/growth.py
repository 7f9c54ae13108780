"""How view counts of videos grow while they trend, learnt from all videos.

A video's count grows fastest on its first trending days and the faster, the
more it has just grown.  The model holds the median growth to the next day for
each such situation; medians keep single wrong counts from mattering.  It is a
small table, learnt in one grouped pass and stored like any other.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.parsing import trending_day

OLDEST = 30     # days since a video's first reading; later ones count as this
STEEPEST = 10   # classes of a tenth for the growth since the day before
LEAST = 30      # examples that a situation needs to have a growth of its own


def readings(videos: DataFrame) -> DataFrame:
    """(video_id, date, views): a video's greatest count on each trending day,
    over all markets."""
    return videos.select("video_id", trending_day("trending_date").alias("date"), "views").where(
        "video_id is not null and date is not null and views is not null").groupBy("video_id", "date").agg(
        F.max("views").alias("views"))


def growth_examples(counts: DataFrame) -> DataFrame:
    """One row for each reading that has another on the next day, both above
    zero: video_id, date (the next day), current_views and actual_views (the
    next day's), and the situation: age in days and the class of growth since
    the day before (-1 if that is unknown)."""
    video = Window.partitionBy("video_id").orderBy("date")
    known = counts.select("video_id", "date", "views", F.lead("date").over(video).alias("_next"),
                          F.lead("views").over(video).alias("_later"), F.lag("date").over(video).alias("_last"),
                          F.lag("views").over(video).alias("_before"), F.min("date").over(video).alias("_first"))
    grown = F.floor((F.col("views") / F.col("_before") - 1) * 10)
    followed = (F.datediff("date", "_last") == 1) & (F.col("_before") > 0)
    return known.where((F.datediff("_next", "date") == 1) & (F.col("views") > 0) & (F.col("_later") > 0)).select(
        "video_id", F.col("_next").alias("date"), F.col("views").alias("current_views"),
        F.col("_later").alias("actual_views"),
        F.least(F.datediff("date", "_first"), F.lit(OLDEST)).alias("age"),
        F.when(followed, F.greatest(F.least(grown, F.lit(STEEPEST)), F.lit(0))).otherwise(-1).cast("int").alias("grown"))


def first_test_day(examples: DataFrame, days: int = 28) -> datetime.date | None:
    """The first of the ``days`` last days that examples predict."""
    last = examples.agg(F.max("date")).first()[0]
    return last and last - datetime.timedelta(days=days - 1)


def learn_growth(examples: DataFrame) -> DataFrame:
    """The model (age, grown, growth): the median factor to the next day for
    each situation, and for each age with a null ``grown``."""
    factor = F.percentile_approx(F.col("actual_views") / F.col("current_views"), 0.5, 10_000)
    return examples.rollup("age", "grown").agg(factor.alias("growth"), F.count("*").alias("examples")).where(
        F.col("age").isNotNull() & (F.col("grown").isNull() | (F.col("examples") >= LEAST))).drop("examples")


def predict_growth(examples: DataFrame, model: DataFrame) -> DataFrame:
    """``examples`` with predicted_views.  A situation that the model lacks has
    the growth of its age; an age that it lacks, none.

    The model is broadcast: it has (OLDEST + 1) * (STEEPEST + 3) rows at most.
    """
    def growth(rows: DataFrame, name: str) -> DataFrame:
        return F.broadcast(rows.withColumnRenamed("growth", name))

    factor: Column = F.coalesce("_own", "_any", F.lit(1.0))
    return (examples.join(growth(model.where("grown is not null"), "_own"), ["age", "grown"], "left")
            .join(growth(model.where("grown is null").drop("grown"), "_any"), "age", "left")
            .select("video_id", "date", "current_views", "actual_views",
                    (F.col("current_views") * factor).alias("predicted_views")))
