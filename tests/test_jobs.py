"""Sinks and batch jobs: what is written is what is read back."""

import json

import pytest
from pyspark.sql.utils import AnalysisException

from trendlens.operators import clean, metrics, reports
from trendlens.plans import queries
from trendlens.session import work_dir
from trendlens.sources.tables import read_table, write_table

from .compare import assert_same_rows
from .conftest import data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_parquet_round_trip_and_missing_table(spark):
    videos = clean.clean_videos(spark.read.parquet(f"{data_dir('odd')}/trending_raw.parquet"))
    root = work_dir(spark, "jobs-test")
    write_table(videos.limit(5), root, "videos")
    write_table(videos, root, "videos")
    back = read_table(spark, root, "videos")
    assert back.schema == videos.schema
    assert_same_rows(_rows(back), _rows(videos))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, root, "never_written")


def test_json_records_parse_back_to_source_rows(spark):
    root = data_dir("odd")
    records = queries.json_records_export(spark, root).collect()
    videos = queries.clean_videos(spark, root)
    sources = {
        "leaderboard": reports.leaderboard_report(metrics.top_channels(videos)).drop("views_label"),
        "daily_feed": metrics.daily_feed(metrics.daily_views(videos)),
        "category_ranking": metrics.category_ranking(metrics.category_engagement(videos)),
    }
    for name, df in sources.items():
        parsed = [json.loads(r["record"]) for r in records if r["source"] == name]
        assert all(list(p) == df.columns for p in parsed), "every member written, in column order"
        assert_same_rows([tuple(p.values()) for p in parsed], _rows(df))
