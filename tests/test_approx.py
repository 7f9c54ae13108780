"""Approximate summaries stay within their stated error."""

from pyspark.sql import functions as F

from trendlens.operators import approx, clean, metrics

from .conftest import data_dir


def test_distinct_estimates(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.1')}/trending_raw.parquet")
    exact = raw.groupBy("channel_title").agg(F.countDistinct("video_id").alias("exact"))
    est = approx.approx_distinct_videos(raw)
    joined = est.join(exact, est["channel_title"].eqNullSafe(exact["channel_title"]))
    bad = joined.where(
        ((F.col("exact") <= 100) & (F.abs(F.col("videos_estimate") - F.col("exact")) > 1))
        | (F.abs(F.col("videos_estimate") - F.col("exact")) > 0.05 * F.col("exact")))
    assert bad.count() == 0
    n = raw.select("channel_title").where(F.col("channel_title").isNotNull()).distinct().count()
    got = approx.approx_distinct_channels(raw).collect()[0][0]
    assert abs(got - n) <= 0.02 * n


def test_engagement_quantile_ranks(spark):
    videos = clean.clean_videos(spark.read.parquet(f"{data_dir('sf0.01')}/trending_raw.parquet"))
    got = {r[0]: r for r in approx.approx_engagement_quantiles(videos).collect()}
    values = {}
    for r in videos.where(F.col("engagement").isNotNull()).select("category_id", "engagement").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[cat][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_approximate_leaderboard_bounds(spark):
    videos = clean.clean_videos(spark.read.parquet(f"{data_dir('sf0.1')}/trending_raw.parquet"))
    exact = {r[0]: r[1] for r in metrics.channel_totals(videos).collect()}
    total = sum(v for v in exact.values() if v is not None)
    ranked = sorted((v for v in exact.values() if v is not None), reverse=True)
    v50 = ranked[49]
    # A tiny summary per task forces the error path to be exercised.
    for counters in (2000, 60):
        got = {r[0]: r[1] for r in approx.approx_top_channels(videos.repartition(7), counters=counters).collect()}
        assert len(got) == 50
        bound = total / (counters + 1)
        for title, est in got.items():
            assert abs(est - exact[title]) <= bound + 1
        if counters == 2000:
            for title, est in got.items():
                assert exact[title] >= v50 - 0.002 * total
            for title, v in exact.items():
                if v is not None and v > v50 + 0.002 * total:
                    assert title in got
