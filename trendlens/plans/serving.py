"""Answering logged API requests in bulk.

Every request of one kind is answered in one distributed plan: the distinct
names or queries are resolved once, the answers are joined back to the
requests, and the answers to a hot name (one that many requests ask for or many
channels match) are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import name_key, percent_decode, request_name
from trendlens.operators import lookup, relevance
from trendlens.operators.metrics import LEADERBOARD_SIZE, leaderboard_order

DEFAULT_LIMIT = 20
HISTORY_SHARES = 32     # tasks that the answers to one history name are spread over


def requests_of(requests: DataFrame, endpoint: str, need_arg: bool = True) -> DataFrame:
    """Distinct logged requests of one endpoint (repeated log lines are exact
    copies, so row-level distinct keeps one)."""
    rows = requests.where(F.col("endpoint") == endpoint)
    if need_arg:
        rows = rows.where(F.col("arg").isNotNull())
    return rows.distinct()


def history_keys(requests: DataFrame) -> DataFrame:
    """History requests with their lookup key: decoded, trimmed, lower-cased."""
    return requests_of(requests, "history").withColumn("query", name_key(percent_decode("arg")))


def answer_history(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Per history request, the daily rows of every title its name resolves to.

    A short name can match most channels, so there are far more answers than
    daily rows.  Days become text before they are repeated for each request,
    and each name's channels are dealt into shares that are joined apart.
    """
    reqs = history_keys(requests).select("request_id", "query")
    resolved = lookup.resolve_channels(reqs, daily).select("query", "channel_title")
    share = F.pmod(F.xxhash64("channel_title"), F.lit(HISTORY_SHARES)).cast("int")
    rows = resolved.join(lookup.history_rows(daily), "channel_title").withColumn("_share", share)
    shares = F.explode(F.sequence(F.lit(0), F.lit(HISTORY_SHARES - 1)))
    return (reqs.withColumn("_share", shares).join(rows, ["query", "_share"])
            .select("request_id", "channel_title", "date", "daily_views", "daily_likes"))


def resolution_report(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Per history request: its key, how it resolved and to how many titles."""
    reqs = history_keys(requests).select("request_id", "query")
    outcomes = lookup.resolution_outcomes(reqs, daily)
    return reqs.join(outcomes, "query").select("request_id", "query", "outcome", "channels")


def answer_search(requests: DataFrame, daily: DataFrame, mode: str = "regex",
                  limit: int = lookup.SEARCH_LIMIT) -> DataFrame:
    """Per search request, up to ``limit`` matching titles."""
    reqs = requests_of(requests, "search").withColumn("q", lookup.search_key(F.col("arg")))
    found = lookup.search_titles(reqs.select("q").distinct(), daily, mode, limit)
    return reqs.join(found, "q").select("request_id", "channel_title")


def answer_ranked_search(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Per search request, its most relevant channels."""
    reqs = requests_of(requests, "search").withColumn("q", lookup.search_key(F.col("arg")))
    found = relevance.ranked_search(reqs.select("q"), directory)
    return reqs.join(found, "q").select("request_id", "rank", "channel_title", "score")


def suggested_names(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Channels that may be meant by the names in history and forecast requests."""
    names = requests.where(F.col("endpoint").isin("history", "forecast") & F.col("arg").isNotNull()).select(
        name_key(percent_decode("arg")).alias("name"))
    return relevance.suggest_channels(names, directory)


def answer_leaderboard(requests: DataFrame, top: DataFrame) -> DataFrame:
    """Per top-channels request, ranks 1..min(limit, 50) of the leaderboard.

    The ranked leaderboard has at most 50 rows, so it is broadcast and each
    request is expanded to the ranks it asks for (an equi-join on rank).
    """
    board = top.orderBy(*leaderboard_order()).limit(LEADERBOARD_SIZE)
    rank = F.row_number().over(Window.orderBy(*leaderboard_order())).cast("int")
    board = board.withColumn("rank", rank)
    reqs = requests_of(requests, "top-channels", need_arg=False)
    limit = F.coalesce(F.col("limit_arg"), F.lit(DEFAULT_LIMIT))
    upto = F.least(limit, F.lit(LEADERBOARD_SIZE))
    wanted = (reqs.where(upto >= 1)
              .select("request_id", F.explode(F.sequence(F.lit(1), upto)).alias("rank")))
    return (wanted.join(F.broadcast(board), "rank")
            .select("request_id", "rank", "channel_title", "total_views", "total_likes"))


def forecast_names(requests: DataFrame) -> DataFrame:
    """Forecast requests with the channel name they ask for (case kept)."""
    return requests_of(requests, "forecast").withColumn("name", request_name("arg"))


def missing_forecasts(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct requested names with no stored forecast under that exact title."""
    names = forecast_names(requests).select(F.col("name").alias("channel_title")).distinct()
    return names.join(stored.select("channel_title").distinct(), "channel_title", "left_anti")


def page_rows(requests: DataFrame, daily: DataFrame, forecasts_for) -> DataFrame:
    """Channel-page chart rows per history request: matched history as actual
    values, then the forecast of the exact title the request names.

    ``forecasts_for(names)`` returns forecast rows for a DataFrame of names.
    """
    reqs = history_keys(requests).withColumn("name", request_name("arg"))
    history = answer_history(requests, daily).select(
        "request_id", "date", F.col("daily_views").alias("actual"),
        F.lit(None).cast("double").alias("predicted"))
    names = reqs.select(F.col("name").alias("channel_title")).distinct()
    fc = forecasts_for(names)
    predicted = (reqs.select("request_id", F.col("name").alias("channel_title"))
                 .join(fc, "channel_title")
                 .select("request_id", F.date_format("date", "yyyy-MM-dd").alias("date"),
                         F.lit(None).cast("bigint").alias("actual"),
                         F.col("predicted_views").alias("predicted")))
    return history.unionByName(predicted)
