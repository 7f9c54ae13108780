"""Laws the summaries obey on the given tables, whatever the partitioning."""

import datetime

from pyspark.sql import functions as F

from trendlens.operators import clean, forecast, metrics

from .compare import assert_same_rows
from .conftest import data_dir


def _videos(spark, folder="odd", parts=None):
    raw = spark.read.parquet(f"{data_dir(folder)}/trending_raw.parquet")
    if parts:
        raw = raw.repartition(parts)
    return raw, clean.clean_videos(raw)


def test_cleaning_keeps_rows_and_columns(spark):
    raw, videos = _videos(spark)
    assert videos.count() == raw.count()
    assert videos.columns[: len(raw.columns)] == raw.columns
    assert videos.columns[len(raw.columns):] == ["comments", "publish_time_ts", "engagement"]


def test_shares_sum_to_one(spark):
    _, videos = _videos(spark)
    shares = metrics.category_share(metrics.category_engagement(videos))
    assert abs(shares.agg(F.sum("share")).collect()[0][0] - 1.0) < 1e-9


def test_forecasts_are_consecutive_non_negative_days(spark):
    _, videos = _videos(spark, "sf0.01")
    rows = forecast.forecast(metrics.daily_views(videos)).collect()
    by_title = {}
    for r in rows:
        by_title.setdefault(r[0], []).append((r[1], r[2]))
    for days in by_title.values():
        days.sort()
        assert len(days) == 7
        assert all(p >= 0 for _, p in days)
        assert all(b[0] - a[0] == datetime.timedelta(days=1) for a, b in zip(days, days[1:]))


def test_repartitioning_changes_nothing(spark):
    _, one = _videos(spark, "odd")
    _, many = _videos(spark, "odd", parts=13)
    for build in (metrics.channel_totals, metrics.daily_views, metrics.category_engagement,
                  lambda v: forecast.forecast(metrics.daily_views(v))):
        assert_same_rows([tuple(r) for r in build(many).collect()],
                         [tuple(r) for r in build(one).collect()], rel=1e-6)
