"""Physical plans: pruned scans, partial aggregation, no Python on the hot
path, no single-partition exchanges and no nested-loop joins."""

from trendlens.operators import metrics
from trendlens.plans import queries

from .conftest import data_dir


def _plan(df) -> str:
    """The final physical plan (after adaptive re-planning)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_leaderboard_is_pruned_partial_and_top_k(spark):
    # The plan that builds the table; the query itself reads the stored one.
    plan = _plan(metrics.top_channels(queries.clean_videos(spark, data_dir("sf0.01"))))
    assert "ReadSchema: struct<channel_title:string,views:string,likes:string>" in plan
    assert "partial_try_sum" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_forecast_has_no_single_partition_exchange(spark):
    plan = _plan(queries.forecast_long_horizon(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_per_country_top_k_limits_before_the_shuffle(spark):
    plan = _plan(queries.top_channels_by_country(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_pattern_matching_is_a_grid_not_a_nested_loop(spark):
    plan = _plan(queries.serve_search_requests(spark, data_dir("sf0.01")))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
