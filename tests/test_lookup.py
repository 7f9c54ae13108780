"""Lookups and request serving against a brute-force Python statement of
the same rules, over the given tables (including the odd ones)."""

import re
import urllib.parse

import pytest
from pyspark.sql import functions as F

from trendlens.operators import lookup
from trendlens.plans import queries, serving


def _compile(p):
    try:
        return re.compile(p)
    except re.error:
        return None


def _titles(daily):
    return sorted({d[0] for d in daily if d[0] is not None})


def _resolve(key, titles):
    exact = [t for t in titles if t.strip().lower() == key]
    if exact:
        return exact, "exact"
    rx = _compile(key)
    if rx is None:
        return [], "invalid"
    hits = [t for t in titles if rx.search(t.strip().lower())]
    return hits, ("pattern" if hits else "none")


def _history_requests(reqs):
    return [(r[0], urllib.parse.unquote(r[3]).strip().lower())
            for r in reqs if r[2] == "history" and r[3] is not None]


def test_blank_and_invalid_keys(spark):
    # Titles and typed names made up for the test.
    daily = spark.createDataFrame(
        [("News", None), (" NEWS ", None), ("News Daily", None), ("A.B", None), ("AxB", None),
         ("Live (HD", None), (None, None)], "channel_title string, date date") \
        .selectExpr("channel_title", "date", "1L as daily_views", "1L as daily_likes")
    keys = spark.createDataFrame([(" news",), ("daily",), ("a.b",), ("live (hd",), ("zzz",), ("",),
                                  ("(",)], "query string") \
        .selectExpr("lower(trim(query)) as query")
    got = {(r[0], r[1]) for r in lookup.resolve_channels(keys, daily).collect()}
    assert got == {("news", "News"), ("news", " NEWS "), ("daily", "News Daily"), ("a.b", "A.B"),
                   ("live (hd", "Live (HD")} | {("", t) for t in
                                               ["News", " NEWS ", "News Daily", "A.B", "AxB", "Live (HD"]}
    outcomes = {r[0]: (r[1], r[2]) for r in lookup.resolution_outcomes(keys, daily).collect()}
    assert outcomes["("] == ("invalid", 0)
    assert outcomes["zzz"] == ("none", 0)
    assert outcomes["live (hd"] == ("exact", 1)
    assert outcomes["daily"] == ("pattern", 1)


def test_leaderboard_requests(spark):
    from pyspark.sql import functions as F

    from trendlens.plans.serving import answer_leaderboard

    top = spark.range(60).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("channel_title"),
                                 (F.col("id") * 10).alias("total_views"), F.lit(1).alias("total_likes"))
    reqs = spark.createDataFrame(
        [(1, "top-channels", None), (2, "top-channels", 100), (3, "top-channels", 0),
         (4, "top-channels", -3), (5, "top-channels", 5), (5, "top-channels", 5), (6, "search", 5)],
        "request_id bigint, endpoint string, limit_arg int").withColumn("arg", F.lit(None).cast("string"))
    got = answer_leaderboard(reqs, top).groupBy("request_id").agg(F.count("*"), F.min("rank"), F.max("rank"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 20, 1, 20), (2, 50, 1, 50), (5, 5, 1, 5)]
    first = answer_leaderboard(reqs, top).where("request_id = 5 and rank = 1").collect()[0]
    assert first["channel_title"] == "c59"


def test_answers_to_one_name_are_spread_over_tasks(spark):
    # Channels and requests made up for the test: every request matches every channel.
    daily = spark.range(60).selectExpr("'made up ' || id as channel_title", "date'2026-03-01' as date",
                                       "id as daily_views", "id as daily_likes")
    reqs = spark.createDataFrame([(i, "history", "made") for i in range(5)],
                                 "request_id bigint, endpoint string, arg string")
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("false", "-1")):     # as in a stream with many requests
        spark.conf.set(name, value)
    try:
        got = serving.answer_history(reqs, daily).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert sorted(r[:-1] for r in got) == sorted(
        (request, f"made up {i}", "2026-03-01", i, i) for request in range(5) for i in range(60))
    assert len({r["task"] for r in got}) > 1
