"""Suggestions, ranked search, the chart feed and pooled forecasts against plain Python."""

import math
import re
from collections import defaultdict
from statistics import mean, median

import pytest

from trendlens.operators import relevance
from trendlens.plans import queries

from .compare import assert_same_rows
from .conftest import data_dir


def apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_all_channels_two_errors_away(spark):
    keys = ["kitchen", "kitchens", "chicken", "a", "ab", "abc", "", "été 🎉", "daily mix", "daly mix", "x y z", "news"]
    names = ["kithcen", "kitchen", "ktchen", "", "b", "abcd", "ete 🎉", "dialy mix", "daily mixes", "xyz", "mews", "n.ws", None]
    directory = spark.createDataFrame([(k, k.upper(), 1) for k in keys], "channel_key string, channel_title string, total_views int")
    got = relevance.suggest_channels(spark.createDataFrame([(n,) for n in names * 2], "name string"), directory).collect()
    want = {(n, k, k.upper(), apart(n, k)) for n in names if n and n not in keys for k in keys if k and apart(n, k) <= 2}
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 10


def test_common_words_pair_few_channels_with_each_search(spark):
    count = 2 * relevance.COMMON
    directory = spark.range(count).selectExpr(
        "concat('n', id, ' daily tv') channel_key", "concat('N', id) channel_title", "id total_views")
    searches = spark.range(count).selectExpr("concat('n', id, ' tv daily') q")
    pairs = relevance._candidates(searches, directory, 5).groupBy("q").count().agg({"count": "max"}).first()[0]
    assert pairs <= 3 * 5 + relevance.COMMON
    best = {r["q"]: r["channel_title"] for r in relevance.ranked_search(searches, directory, 5).where("rank = 1").collect()}
    assert best[f"n{count - 1} tv daily"] == f"N{count - 1}" and len(best) == count


def test_search_by_relevance(spark):
    channels = [("velora kitchen", 5), ("kitchen news", None), ("news daily", 9), ("newsroom", 9), ("", 3), ("été-news 24", 1)]
    asked = ["news", "kitchen new", "new news new", "24 été", "?!", "zzz", "n d"]
    directory = spark.createDataFrame([(k, k.title(), v) for k, v in channels], "channel_key string, channel_title string, total_views int")
    split = lambda text: set(re.findall(r"\w+", text))
    want = []
    for q in asked:
        scores = defaultdict(float)
        for word in split(q):
            found = [c for c in channels if any(w.startswith(word) for w in split(c[0]))]
            for c in found:
                scores[c] += math.log(1 + len(channels) / len(found))
        order = sorted((-round(s, 6), c[1] is None, -(c[1] or 0), c[0]) for c, s in scores.items())
        want += [(q, i, key.title(), -score) for i, (score, _, _, key) in enumerate(order[:3], 1)]
    got = relevance.ranked_search(spark.createDataFrame([(q,) for q in asked], "q string"), directory, limit=3)
    assert_same_rows(map(tuple, got.collect()), want)


@pytest.mark.parametrize("common, most", [(0, 5), (1, 1), (2, 2)])
def test_common_words_change_no_answer(spark, monkeypatch, common, most):
    monkeypatch.setattr(relevance, "COMMON", common)
    monkeypatch.setattr(relevance, "MOST_COMMON", most)
    test_search_by_relevance(spark)


def thinned(points):
    last, kept = len(points) - 1, [0]
    if len(points) <= 30:
        return points
    start = lambda k: 1 + k * (last - 1) // 28
    for k in range(28):
        after = range(start(k + 1), start(k + 2)) if k < 27 else [last]
        x, y = mean(after), mean(points[i][1] for i in after)
        a = kept[-1]
        areas = [(abs((a - x) * (points[i][1] - points[a][1]) - (a - i) * (y - points[a][1])), i)
                 for i in range(start(k), start(k + 1))]
        kept.append(next(i for area, i in areas if area >= max(areas)[0] * (1 - 1e-9)))
    return [points[i] for i in [*kept, last]]


def test_pooled_forecasts_are_steady(spark):
    pooled = queries.forecast_pooled(spark, data_dir("sf0.01")).collect()
    assert all(r["predicted_views"] is not None and 0 <= r["predicted_views"] < 1e12 for r in pooled)
    errors = defaultdict(list)
    for r in pooled:
        if r["actual_views"] is not None:
            errors[r["channel_title"]].append(abs(r["predicted_views"] - r["actual_views"]))
    lines = [r["mae"] for r in queries.forecast_backtest(spark, data_dir("sf0.01")).collect()]
    assert len(errors) == len(lines) > 100
    assert median(map(mean, errors.values())) <= 0.7 * median(lines)


@pytest.mark.parametrize("name", ["forecast_pooled", "chart_feed", "ranked_search", "suggest_channel_names"])
def test_odd_tables(spark, name):
    assert getattr(queries, name)(spark, data_dir("odd")).count() >= 0
