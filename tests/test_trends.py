"""Trend summaries over small rows whose answers are worked out by hand."""

import datetime as dt

import pytest

from trendlens.operators import metrics, videos
from trendlens.plans import queries

SCHEMA = ("channel_title string, video_id string, country string, trending_date string, views bigint, "
          "tags string, category_id string, publish_time_ts timestamp, engagement double")
NOON = dt.datetime(2026, 1, 1, 12)


def record(title, video, country, day, views, tags=None, category="1", published=NOON, engagement=None):
    return title, video, country, day and f"26.{day:02d}.01", views, tags, category, published, engagement


def rows(df):
    return {tuple(row) for row in df.collect()}


def day(number):
    return dt.date(2026, 1, number)


def test_growth_follows_rows_and_averages_seven_calendar_days(spark):
    daily = spark.createDataFrame(
        [("a", day(1), 10), ("a", day(2), 14), ("a", day(8), 20), ("a", day(9), None), ("a", day(20), 5),
         ("A", day(2), 7), (None, day(1), 1), ("a", None, 1)],
        "channel_title string, date date, daily_views bigint")
    assert rows(metrics.channel_growth(daily)) == {
        ("a", day(1), 10, None, None), ("a", day(2), 14, 4, 4.0), ("a", day(8), 20, 6, 5.0),
        ("a", day(9), None, None, 6.0), ("a", day(20), 5, None, None), ("A", day(2), 7, None, None)}


def test_categories_by_day_keep_missing_codes_and_days(spark):
    table = spark.createDataFrame([
        record("a", "v", "US", 1, 10, engagement=0.2), record("a", "v", "US", 2, 5, engagement=0.4),
        record("a", "w", "US", 2, 3, published=None), record("a", "w", "US", 2, None, category=None)], SCHEMA)
    got = {(r.category_id, r.date): (r.avg_engagement and round(r.avg_engagement, 9), r.sum_views)
           for r in metrics.category_by_day(table).collect()}
    assert got == {("1", day(1)): (0.3, 15), ("1", None): (None, 3), (None, day(1)): (None, None)}


def test_gains_compare_the_highest_reading_of_each_day(spark):
    table = [record("a", "v", "US", 1, 10), record("a", "v", "DE", 1, 12), record("a", "v", "US", 4, 9),
             record("a", "w", "US", 4, 1), record("a", "v", "US", 5, 20), record("a", "w", "US", 5, None),
             record(None, "v", "US", 5, 3), record("a", "v", "US", None, 3)]
    for repeated in (table, table * 2):
        got = videos.channel_views_gained(spark.createDataFrame(repeated, SCHEMA))
        assert rows(got) == {("a", day(1), 1, None), ("a", day(4), 2, -3), ("a", day(5), 1, 11)}


def test_spread_counts_every_later_market(spark):
    table = [record("a", "v", "US", 1, 1), record("a", "v", "DE", 3, 1), record("a", "v", "FR", 3, 1),
             record("a", "w", "US", 2, 1), record("a", "w", "DE", 3, 1), record("a", "w", None, 1, 1),
             record("a", "x", "DE", 1, 1), record("a", "x", "US", 2, 1), record("a", "x", "FR", None, 1)]
    for repeated in (table, table * 2):
        got = videos.market_spread(spark.createDataFrame(repeated, SCHEMA))
        assert rows(got) == {("US", "DE", 2, 1.5), ("US", "FR", 1, 2.0), ("DE", "US", 1, 1.0)}


def test_tags_count_each_video_and_channel_once(spark):
    table = [record("a", "v", "US", 1, 10, 'News|"news"| "Live Show" |""'), record("a", "v", "DE", 2, 15, "NEWS"),
             record("b", "w", "US", 1, 5, '"news"|[none]'), record(None, "x", "US", 1, None, "quiet"),
             record("a", "y", "US", 1, 9, "[none]"), record("a", "z", "US", 1, 9)]
    for repeated in (table, table * 2):
        got = videos.tag_performance(spark.createDataFrame(repeated, SCHEMA))
        assert rows(got) == {("news", 2, 2, 20), ("live show", 1, 1, 10), ("quiet", 1, 0, None)}


def test_directory_joins_spellings_of_one_channel(spark):
    table = spark.createDataFrame(
        [("Velora", "v", 1, None), (" velora\u00a0", "v", 2, 1), ("VELORA", "w", None, 2), ("VELORA", "w", 4, 2),
         ("b", "x", None, None), ("B", "x", None, None), (" ", "y", 1, 1), ("", "z", 1, 1), (None, "z", 9, 9)],
        "channel_title string, video_id string, views bigint, likes bigint")
    assert rows(videos.channel_directory(table)) == {
        ("velora", "VELORA", 3, 2, 7, 5), ("b", "B", 2, 1, None, None), ("", "", 2, 2, 2, 2)}


def test_catalogue_takes_usual_details_and_timing_their_medians(spark):
    late = dt.datetime(2026, 1, 4, 23)
    table = spark.createDataFrame([
        (" b ", "v", "US", "26.03.01", 5, NOON), ("b", "v", "US", "26.05.01", 9, NOON), ("a", "v", "DE", "26.02.01", 7, late),
        (" ", "w", "US", "26.02.01", None, NOON), ("d", "x", "US", "bad", 1, None), ("c", "x", None, "26.02.01", 2, None)],
        "title string, video_id string, country string, trending_date string, views bigint, publish_time_ts timestamp")
    table = table.selectExpr("*", "title as channel_title", "'1' as category_id")
    for repeated in (table, table.union(table)):
        catalogue = videos.video_catalogue(repeated)
        # Days are written year, day, month.
        assert rows(catalogue) == {
            ("v", "b", "b", "1", NOON, day(2), day(5), 2, 9), ("w", None, None, "1", NOON, day(2), day(2), 1, None),
            ("x", "c", "c", "1", None, day(2), day(2), 1, 2)}
        assert rows(videos.publish_timing(repeated, catalogue)) == {
            ("US", 4, 12, 2, 1.5, 9.0), ("DE", 4, 12, 1, 1.0, 7.0)}
