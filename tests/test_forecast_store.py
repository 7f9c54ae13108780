"""The forecast store and forecast serving, checked against brute force."""

import datetime
import urllib.parse

import pytest

from trendlens.operators.forecast import forecast
from trendlens.plans import forecast_store, queries
from trendlens.plans.forecasting import serve_forecasts, serve_forecasts_in_order
from trendlens.session import work_dir

D = datetime.date


def _linear(spark, titles, views=(10, 20, 30)):
    rows = [(t, D(2024, 1, 1) + datetime.timedelta(days=i), v, 1)
            for t in titles for i, v in enumerate(views)]
    return spark.createDataFrame(rows, "channel_title string, date date, daily_views bigint, daily_likes bigint")


def _store_rows(spark, path):
    return sorted((r[0], r[1], r[2]) for r in forecast_store.read_store(spark, path).collect())


def test_titles_with_path_characters_are_stored_intact(spark):
    titles = ["AC/DC", "007", "..", "a=b%", "it's \"quoted\""]
    path = work_dir(spark, "store-test")
    forecast_store.save_forecasts(spark, forecast(_linear(spark, ["007"])), path)
    assert {r[0] for r in _store_rows(spark, path)} == {"007"}
    assert len(_store_rows(spark, path)) == 7
    forecast_store.save_forecasts(spark, forecast(_linear(spark, titles, (1, 2, 4, 8))), path)
    rows = _store_rows(spark, path)
    assert {r[0] for r in rows} == set(titles) and len(rows) == 35
    before = [r for r in rows if r[0] != "007"]
    forecast_store.save_forecasts(spark, forecast(_linear(spark, ["007"])), path)
    after = _store_rows(spark, path)
    assert [r for r in after if r[0] != "007"] == before
    assert [r[2] for r in after if r[0] == "007"] == [40.0, 50.0, 60.0, 70.0, 80.0, 90.0, 100.0]


def test_save_keeps_repeats_of_untouched_titles(spark):
    path = work_dir(spark, "store-test")
    stored = spark.createDataFrame(
        [("keep", D(2024, 2, 1), 1.0), ("keep", D(2024, 2, 1), 1.0), ("old", D(2024, 2, 1), 5.0)],
        "channel_title string, date date, predicted_views double")
    forecast_store.create_store(stored, path)
    forecast_store.save_forecasts(spark, forecast(_linear(spark, ["old"])), path)
    rows = _store_rows(spark, path)
    assert [r for r in rows if r[0] == "keep"] == [("keep", D(2024, 2, 1), 1.0)] * 2
    assert len([r for r in rows if r[0] == "old"]) == 7


def test_batch_serving_reads_store_as_before_the_job(spark):
    daily = _linear(spark, ["A"])
    path = work_dir(spark, "store-test")
    old = spark.createDataFrame([("A", D(2023, 1, 1), 1.0)], "channel_title string, date date, predicted_views double")
    forecast_store.create_store(old, path)
    t = datetime.datetime
    reqs = spark.createDataFrame(
        [(1, t(2024, 1, 1), "forecast", "A", None, True), (2, t(2024, 1, 2), "forecast", "A", None, False),
         (3, t(2024, 1, 3), "forecast", "%41", None, None), (4, t(2024, 1, 3), "forecast", "B", None, None)],
        "request_id bigint, requested_at timestamp, endpoint string, arg string, limit_arg int, refresh boolean")
    got = serve_forecasts(reqs, daily, path).groupBy("request_id").count().collect()
    assert sorted(tuple(r) for r in got) == [(1, 7), (2, 1), (3, 1)]
    ordered, _ = serve_forecasts_in_order(reqs, daily, path)
    got = ordered.groupBy("request_id").count().collect()
    assert sorted(tuple(r) for r in got) == [(1, 7), (2, 7), (3, 7)]
    assert len([r for r in forecast_store.read_store(spark, path).collect() if r[0] == "A"]) == 7


def test_interrupted_save_leaves_other_channels(spark, tmp_path, monkeypatch):
    """A save that stops half-way, at any step, loses nothing; its retry completes it."""
    from pyspark.sql import DataFrameWriter

    from trendlens.sources import keyed_store

    path, keys = str(tmp_path / "store"), ["k"]
    old = spark.range(400).selectExpr("cast(id as string) k", "id v")
    new = spark.createDataFrame([("7", 70), ("7", 71), ("new", 1)], old.schema)
    keyed_store.create(old, path)
    write = DataFrameWriter.parquet
    for after in (False, True):
        def stop(writer, *args, after=after, **options):
            if after:
                write(writer, *args, **options)
            raise OSError("stopped")

        monkeypatch.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(OSError):
            keyed_store.replace_keys(new, path)
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        kept = keyed_store.read(spark, path, old.schema, keys).where("k not in ('7', 'new')")
        assert kept.count() == 399
    keyed_store.replace_keys(new, path)
    want = {(str(i), i) for i in range(400) if i != 7} | {("7", 70), ("7", 71), ("new", 1)}
    assert {tuple(r) for r in keyed_store.read(spark, path, old.schema, keys).collect()} == want
    smaller = keyed_store.compact(spark, path, str(tmp_path / "compact"), old.schema, keys)
    assert {tuple(r) for r in keyed_store.read(spark, smaller, old.schema, keys).collect()} == want
