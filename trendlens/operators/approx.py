"""Approximate summaries for inputs too large to total exactly.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
a sketch keeps exact coupons while a group is small and switches to HLL
registers as it grows, so small groups are counted exactly and large ones
within about ``1.04 / sqrt(2^lg_k)``.  Quantiles use ``percentile_approx``.
All are partial aggregates merged after the shuffle, so a hot channel adds
one sketch per task to the shuffle, not its rows.  The approximate leaderboard is a weighted
Misra-Gries summary: every task keeps at most ``counters`` titles while it
streams its rows, and the per-task summaries are summed.  Each estimate is
then at most ``T / (counters + 1)`` below the exact total (``T`` the sum of
all views) and never above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_LG_K = 14       # about 0.8 % standard error per channel
GLOBAL_LG_K = 16      # about 0.4 % for the single global count
QUANTILE_ACCURACY = 10_000
SUMMARY_COUNTERS = 2_000


def _estimate(col: str, lg_k: int):
    sketch = F.hll_sketch_agg(col, lg_k)
    return F.coalesce(F.round(F.hll_sketch_estimate(sketch)).cast("bigint"), F.lit(0).cast("bigint"))


def approx_distinct_videos(raw: DataFrame, lg_k: int = GROUP_LG_K) -> DataFrame:
    """Estimated distinct non-NULL video ids per exact channel title."""
    return raw.groupBy("channel_title").agg(_estimate("video_id", lg_k).alias("videos_estimate"))


def approx_distinct_channels(raw: DataFrame, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL exact channel titles."""
    return raw.agg(_estimate("channel_title", lg_k).alias("channels_estimate"))


def approx_engagement_quantiles(videos: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact count and approximate median and 90th percentile
    of non-NULL engagement (rank error at most n / accuracy)."""
    q = F.percentile_approx("engagement", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (videos.where(F.col("engagement").isNotNull()).groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def _reduce(summary: pd.Series, counters: int) -> pd.Series:
    """Keep at most ``counters`` entries: subtract the (counters+1)-th largest
    weight from all and drop what is no longer positive."""
    if len(summary) <= counters:
        return summary
    cut = np.partition(summary.to_numpy(), len(summary) - counters - 1)[len(summary) - counters - 1]
    reduced = summary - cut
    return reduced[reduced > 0]


def _summarise(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        untitled = []
        for batch in batches:
            batch = batch.fillna({"views": 0.0})
            titled = batch[batch["channel_title"].notna()]
            untitled += [batch.loc[batch["channel_title"].isna(), "views"].sum()] * (len(titled) < len(batch))
            sums = titled.groupby("channel_title", sort=False)["views"].sum().astype("float64")
            summary = _reduce(summary.add(sums, fill_value=0.0), counters)
        out = pd.DataFrame({"channel_title": summary.index.astype(object),
                            "weight": summary.to_numpy()})
        if untitled:
            # The NULL title is one more candidate; it is kept exactly.
            out = pd.concat([out, pd.DataFrame({"channel_title": [None], "weight": [float(sum(untitled))]})])
        yield out
    return run


def approx_top_channels(videos: DataFrame, k: int = 50,
                        counters: int = SUMMARY_COUNTERS) -> DataFrame:
    """Approximate top-``k`` titles by total views from bounded-memory
    per-task summaries (each task holds at most ``counters`` titles)."""
    summaries = videos.select("channel_title", F.col("views").cast("double").alias("views")) \
        .mapInPandas(_summarise(counters), "channel_title string, weight double")
    merged = summaries.groupBy("channel_title").agg(F.sum("weight").alias("_w"))
    return (merged.orderBy(F.col("_w").desc(), F.col("channel_title").asc_nulls_first()).limit(k)
            .select("channel_title", F.round("_w").cast("bigint").alias("views_estimate")))
