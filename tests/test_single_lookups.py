"""Single-name history and search, and get-or-compute forecasts."""

import datetime

import pytest

from trendlens.operators import lookup
from trendlens.operators.forecast import forecast
from trendlens.plans import forecast_store
from trendlens.plans.forecasting import get_or_compute
from trendlens.session import work_dir

# Titles made up for the test, one daily row each.
TITLES = ["News", " NEWS ", "News Daily", "A.B", "AxB", "Live (HD", None]


@pytest.fixture(scope="module")
def daily(spark):
    rows = [(t, datetime.date(2024, 1, 1 + i), i, 1) for i, t in enumerate(TITLES)]
    return spark.createDataFrame(rows, "channel_title string, date date, daily_views bigint, daily_likes bigint")


@pytest.mark.parametrize("name,history,search,literal", [
    (" news", {" NEWS ", "News"}, [" NEWS ", "News", "News Daily"], [" NEWS ", "News", "News Daily"]),
    ("daily", {"News Daily"}, ["News Daily"], ["News Daily"]),
    ("a.b", {"A.B"}, ["A.B", "AxB"], ["A.B"]),
    ("live (hd", {"Live (HD"}, [], ["Live (HD"]),
    ("zzz", set(), [], []),
    (" ", {t for t in TITLES if t is not None}, [], []),
])
def test_single_name_lookups(daily, name, history, search, literal):
    got = lookup.channel_history(daily, name).collect()
    assert {r["channel_title"] for r in got} == history
    dates = [r["date"] for r in got]
    assert dates == sorted(dates)
    assert [r[0] for r in lookup.search_channels(daily, name).collect()] == search
    assert [r[0] for r in lookup.search_channels(daily, name, regex=False).collect()] == literal


def test_search_cap(spark):
    rows = [(f"chan {i:02d}", datetime.date(2024, 1, 1), 1, 1) for i in range(60)]
    daily = spark.createDataFrame(rows, "channel_title string, date date, daily_views bigint, daily_likes bigint")
    got = [r[0] for r in lookup.search_channels(daily, "chan").collect()]
    assert got == [f"chan {i:02d}" for i in range(20)]


def test_get_or_compute(spark):
    rows = [(t, datetime.date(2024, 1, 1 + i), v, 1) for t in ("100%25", "x") for i, v in enumerate((10, 20, 30))]
    daily = spark.createDataFrame(rows, "channel_title string, date date, daily_views bigint, daily_likes bigint")
    path = work_dir(spark, "store-test")
    forecast_store.create_store(forecast(daily.where("channel_title = 'x'")).limit(1), path)
    names = spark.createDataFrame([("100%25",), (" x ",), ("100%25",)], "name string")
    got = get_or_compute(daily, names, path).collect()
    assert sorted({r[0] for r in got}) == ["100%25", "x"]
    assert len([r for r in got if r[0] == "x"]) == 1          # stored row served as is
    assert len([r for r in got if r[0] == "100%25"]) == 7      # computed and stored
    refreshed = get_or_compute(daily, names, path, refresh=True).collect()
    assert len(refreshed) == 14


def test_get_or_compute_on_an_empty_store(spark):
    rows = [("t", datetime.date(2024, 1, 1 + i), v, 1) for i, v in enumerate((10, 20, 30))]
    daily = spark.createDataFrame(rows, "channel_title string, date date, daily_views bigint, daily_likes bigint")
    path = work_dir(spark, "store-test")
    names = spark.createDataFrame([("t",)], "name string")
    assert len(get_or_compute(daily, names, path).collect()) == 7
    assert len(forecast_store.read_store(spark, path).collect()) == 7
