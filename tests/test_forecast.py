"""Forecast model: hand-worked series, MLlib agreement and laws."""

import datetime

import pytest

from trendlens.operators import forecast as fc
from trendlens.plans import queries
from .conftest import data_dir

D = datetime.date


def _days(*offsets):
    return [D(2024, 1, 1) + datetime.timedelta(days=o) for o in offsets]


# (title, rows as (date, views, likes), expected predictions or None, first forecast day)
CASES = [
    ("linear", list(zip(_days(0, 1, 2), [10, 20, 30], [1, 1, 1])),
     [40, 50, 60, 70, 80, 90, 100], D(2024, 1, 4)),
    ("gaps", list(zip(_days(0, 4, 19, 30), [1, 2, 4, 8], [1] * 4)),
     [16, 32, 64, 128, 256, 512, 1024], D(2024, 2, 1)),
    ("clamp", list(zip(_days(0, 1, 2), [10, 30, 0], [1] * 3)),
     [45, 0, 78.75, 0, 154.6875, 0, 325.546875], D(2024, 1, 4)),
    ("flat", list(zip(_days(0, 1, 2), [5, 5, 5], [1] * 3)), [5] * 7, D(2024, 1, 4)),
    ("constant_x", list(zip(_days(0, 1, 2, 3), [5, 5, 5, 11], [1] * 4)), [7] * 7, D(2024, 1, 5)),
    ("null_likes", list(zip(_days(0, 1, 2, 3), [10, 20, 30, 999], [1, 1, 1, None])),
     [40, 50, 60, 70, 80, 90, 100], D(2024, 1, 4)),
    ("null_date", [(None, 10, 1)] + list(zip(_days(1, 2), [20, 30], [1, 1])),
     [40, 50, 60, 70, 80, 90, 100], D(2024, 1, 4)),
    ("one_pair", list(zip(_days(0, 1, 2), [10, 20, None], [1] * 3)), [20] * 7, D(2024, 1, 3)),
    ("no_pairs", list(zip(_days(0, 1, 2), [10, None, 30], [1] * 3)), None, None),
    ("too_short", list(zip(_days(0, 1), [10, 20], [1, 1])), None, None),
]


@pytest.fixture(scope="module")
def daily(spark):
    rows = [(t, d, v, lk) for t, series, _, _ in CASES for d, v, lk in series]
    rows.append((None, D(2024, 1, 1), 5, 1))  # NULL titles are never forecast
    return spark.createDataFrame(rows, "channel_title string, date date, daily_views bigint, daily_likes bigint")


def test_hand_worked_series(daily):
    got = {}
    for r in fc.forecast(daily).collect():
        got.setdefault(r[0], []).append((r[1], r[2]))
    for title, _, want, start in CASES:
        if want is None:
            assert title not in got
            continue
        rows = sorted(got[title])
        assert [d for d, _ in rows] == [start + datetime.timedelta(days=i) for i in range(7)]
        assert [p for _, p in rows] == pytest.approx(want, rel=1e-9, abs=1e-9)
    assert None not in got


def test_backtest_positions(spark):
    rows = [("c", d, v, 1) for d, v in zip(_days(*range(10)), [3, 5, 7, 9, 11, 13, 15, 17, 19, 21])]
    daily = spark.createDataFrame(rows, "channel_title string, date date, daily_views bigint, daily_likes bigint")
    r = fc.backtest(daily).collect()[0]
    # 9 pairs: 7 held out, 2 to fit; the line y = x + 2 fits them exactly.
    assert (r["n_train"], r["n_test"]) == (2, 7)
    assert r["mae"] == pytest.approx(0.0, abs=1e-9) and r["rmse"] == pytest.approx(0.0, abs=1e-9)


def test_channel_series_filter_reaches_the_scan(spark):
    root = data_dir("sf0.01")
    plan = queries.channel_series(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(channel_title), EqualTo(channel_title,Velora Kitchen)]" in plan


def test_one_extreme_day_stops_no_forecast(spark):
    import datetime

    days = [datetime.date(2026, 1, d) for d in range(1, 6)]
    rows = [("big", d, 5 * 10**18 if i == 2 else 10 + i, 1) for i, d in enumerate(days)]
    rows += [("small", d, 10 + 2 * i, 1) for i, d in enumerate(days)]
    daily = spark.createDataFrame(rows, "channel_title string, date date, daily_views bigint, daily_likes bigint")
    got = {r["channel_title"]: r for r in fc.fit_models(fc.training_pairs(daily)).collect()}
    assert abs(got["small"]["slope"] - 1) < 1e-9 and abs(got["small"]["intercept"] - 2) < 1e-9
    assert got["big"]["slope"] is not None and got["big"]["intercept"] is not None
