"""Choice of a forecast model per channel, and growth of videos from day to day."""

import datetime
from collections import defaultdict
from fractions import Fraction
from statistics import median

import pytest

from trendlens.operators import forecast, growth
from trendlens.plans import queries
from trendlens.sources.tables import read_table, write_table

from .compare import assert_same_rows
from .conftest import data_dir

DAY = datetime.timedelta(days=1)


def line(pairs, steps):
    n, xs, ys = len(pairs), [Fraction(p[1]) for p in pairs], [Fraction(p[2]) for p in pairs]
    spread = n * sum(x * x for x in xs) - sum(xs) ** 2
    slope = float((n * sum(x * y for x, y in zip(xs, ys)) - sum(xs) * sum(ys)) / spread) if spread else 0.0
    start, value, out = (float(sum(ys)) - slope * float(sum(xs))) / n, float(ys[-1]), []
    for _ in range(steps):
        value = start + slope * value
        out.append(max(value, 0.0))
    return out


def models(pairs, steps):
    newest = [p[2] for p in pairs[-7:]]
    return {"last": [float(pairs[-1][2])] * steps, "mean": [sum(newest) / len(newest)] * steps, "line": line(pairs, steps)}


def plain(rows):
    channels = defaultdict(list)
    for title, *pair in rows:
        channels[title].append(pair)
    for title, pairs in channels.items():
        pairs.sort()
        held, name, mae = min(7, len(pairs) - 1), "last", None
        if held:
            errors = {m: sum(abs(p - a[2]) for p, a in zip(values, pairs[-held:])) / held
                      for m, values in models(pairs[:-held], held).items()}
            name = next(m for m in errors if errors[m] <= min(errors.values()) * (1 + 1e-9))
            mae = errors[name]
        for step, value in enumerate(models(pairs, 7)[name], 1):
            yield title, pairs[-1][0] + step * DAY, name, mae, value


def with_other_models(spark, folder, to):
    """The records of ``folder`` and those of two channels, made up for the test,
    that a line and a mean forecast best."""
    raw = read_table(spark, data_dir(folder), "trending_raw")
    views = {"made up line": [100 * 2 ** day for day in range(16)],
             "made up mean": [200, 230, 170, 210, 190, 220, 180, 200, 260] + [200, 205, 195, 202, 198, 201, 199]}
    like = raw.first().asDict()
    rows = [{**like, "channel_title": title, "publish_time": f"2026-01-{day:02}T12:00:00Z", "views": str(count)}
            for title, counts in views.items() for day, count in enumerate(counts, 1)]
    write_table(raw.union(spark.createDataFrame(rows, raw.schema)), to, "trending_raw")
    return to


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chosen_models_equal_plain_python(spark, folder, tmp_path):
    root = data_dir(folder) if folder == "odd" else with_other_models(spark, folder, str(tmp_path))
    pairs = queries.training_pairs(spark, root).collect()
    got = [tuple(r) for r in queries.forecast_best_model(spark, root).collect()]
    assert_same_rows(got, list(plain(map(tuple, pairs))), rel=1e-6)
    assert got and (folder == "odd" or len({r[2] for r in got}) == 3)


def test_ties_and_single_pairs(spark):
    """A constant channel is forecast equally well by all models."""
    rows = [("same", datetime.date(2026, 1, 1) + i * DAY, 5.0, 5) for i in range(9)] + [("one", datetime.date(2026, 1, 1), 2.0, 3)]
    pairs = spark.createDataFrame(rows, "channel_title string, date date, prev_day_views double, daily_views bigint")
    got = {(r["channel_title"], r["model"], r["mae"], r["predicted_views"]) for r in forecast.best_model(pairs).collect()}
    assert got == {("same", "last", 0.0, 5.0), ("one", "last", None, 3.0)}
    assert forecast.best_model(pairs.limit(0)).collect() == []


def test_video_forecasts_beat_standing_still(spark):
    got = queries.video_views_forecast(spark, data_dir("sf0.01")).collect()
    assert len(got) > 100 and all(r["predicted_views"] >= 0 for r in got)
    days = {r["date"] for r in got}
    assert max(days) - min(days) <= 27 * DAY and len({(r["video_id"], r["date"]) for r in got}) == len(got)

    def error(name):
        return median(abs(r[name] - r["actual_views"]) / r["actual_views"] for r in got)

    assert error("predicted_views") <= 0.5 * error("current_views")
    assert queries.video_views_forecast(spark, data_dir("odd")).where("predicted_views is null").count() == 0


def test_a_stored_growth_model_predicts_the_same(spark, tmp_path):
    first = datetime.date(2026, 1, 1)
    counts = spark.createDataFrame([(f"v{i}", first + d * DAY, 100 * 2 ** d + i) for i in range(40) for d in range(4)]
                                   + [("gap", first, 7), ("gap", first + 2 * DAY, 9), ("zero", first, 0), ("zero", first + DAY, 4)],
                                   "video_id string, date date, views bigint")
    examples = growth.growth_examples(counts)
    assert examples.count() == 120 and {tuple(r) for r in examples.select("age", "grown").distinct().collect()} <= {
        (0, -1), (1, 7), (1, 8), (1, 9), (1, 10), (2, 8), (2, 9), (2, 10)}
    write_table(growth.learn_growth(examples), str(tmp_path), "growth")
    rows = growth.predict_growth(examples, read_table(spark, str(tmp_path), "growth")).collect()
    assert all(abs(r["predicted_views"] / r["actual_views"] - 1) < 0.2 for r in rows)
    nothing = growth.learn_growth(examples.limit(0))
    assert all(r["predicted_views"] == r["current_views"] for r in growth.predict_growth(examples, nothing).collect())
