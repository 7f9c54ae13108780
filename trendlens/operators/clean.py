"""Typing and enrichment of raw trending records.

Each step runs only when its input columns exist, so exports that lack some
columns still clean; every other column passes through untouched and no row
is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.parsing import counter_to_long, iso_to_timestamp

COUNTER_FIELDS = ("views", "likes", "comment_count")


def cast_counters(raw: DataFrame) -> DataFrame:
    """Retype ``views`` and ``likes`` as BIGINT in place and add ``comments``
    from ``comment_count``; unreadable text becomes NULL."""
    cols = set(raw.columns)
    out = raw
    changes = {c: counter_to_long(c) for c in ("views", "likes") if c in cols}
    if changes:
        out = out.withColumns(changes)
    if "comment_count" in cols:
        out = out.withColumn("comments", counter_to_long("comment_count"))
    return out


def parse_publish_time(raw: DataFrame) -> DataFrame:
    """Add ``publish_time_ts``, the instant ISO-8601 ``publish_time`` denotes."""
    if "publish_time" not in raw.columns:
        return raw
    return raw.withColumn("publish_time_ts", iso_to_timestamp("publish_time"))


def with_engagement(videos: DataFrame) -> DataFrame:
    """Add ``engagement`` = (likes + comments) / views as a double.

    NULL when any input is NULL or views is 0; it may exceed 1.
    """
    cols = set(videos.columns)
    if not {"likes", "comments", "views"} <= cols:
        return videos
    comments = F.col("comments")
    if dict(videos.dtypes)["comments"] == "string":
        comments = comments.try_cast("double")
    numerator = F.col("likes").cast("double") + comments.cast("double")
    views = F.col("views").cast("double")
    return videos.withColumn("engagement", F.when(views != 0, numerator / views))


def clean_videos(raw: DataFrame) -> DataFrame:
    """Typed video rows: counters, publish instant and engagement ratio."""
    return raw.transform(cast_counters).transform(parse_publish_time).transform(with_engagement)


def counter_columns(raw: DataFrame) -> DataFrame:
    """Identity columns plus the three typed counters of each raw record."""
    return raw.select(
        "video_id", "trending_date", "country",
        counter_to_long("views").alias("views"),
        counter_to_long("likes").alias("likes"),
        counter_to_long("comment_count").alias("comments"))


def engagement_rate(raw: DataFrame) -> DataFrame:
    """Per raw record: typed counters and the engagement ratio."""
    return with_engagement(counter_columns(raw))


def publish_time_values(raw: DataFrame) -> DataFrame:
    """Each distinct publish-time text with the instant it parses to.

    Parsing runs after the distinct, so each text is parsed once.
    """
    return (raw.select("publish_time").distinct()
            .withColumn("publish_time_ts", iso_to_timestamp("publish_time")))


REPORT_FIELDS = ("views", "likes", "comment_count", "publish_time")


def cleaning_counts() -> list:
    """Aggregate expressions counting, per typed field, values that were
    missing, failed to parse, or parsed (columns ``<field>__<count>``)."""
    parsed = {
        "views": counter_to_long("views"),
        "likes": counter_to_long("likes"),
        "comment_count": counter_to_long("comment_count"),
        "publish_time": iso_to_timestamp("publish_time"),
    }
    aggs = []
    for field, value in parsed.items():
        src = F.col(field)
        aggs += [
            F.count_if(src.isNull()).alias(f"{field}__missing"),
            F.count_if(src.isNotNull() & value.isNull()).alias(f"{field}__failed"),
            F.count_if(value.isNotNull()).alias(f"{field}__parsed"),
        ]
    return aggs


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Per typed field, how many values were missing, failed or parsed.

    One pass over the records: all twelve counts are conditional sums of a
    single global aggregate (partial sums per task, one tiny final merge).
    """
    stacked = ", ".join(
        f"'{f}', `{f}__missing`, `{f}__failed`, `{f}__parsed`" for f in REPORT_FIELDS)
    return raw.agg(*cleaning_counts()).selectExpr(
        f"stack({len(REPORT_FIELDS)}, {stacked}) as (field, missing, failed, parsed)")


def report_rows(counts: dict) -> list[tuple]:
    """(field, missing, failed, parsed) rows from collected counts."""
    return [(f, counts[f"{f}__missing"], counts[f"{f}__failed"], counts[f"{f}__parsed"])
            for f in REPORT_FIELDS]
