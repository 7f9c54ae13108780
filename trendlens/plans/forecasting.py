"""Serving forecast requests from the forecast store.

All logged forecast requests are answered in one pass against the store as
it was before the job: a request gets the stored rows of its title unless it
asks for a refresh or nothing is stored under that exact title, in which
case it gets a freshly computed forecast.  Only titles that need one are
forecast (the daily series is semi-joined to those names first), and the
fresh forecasts are then saved, replacing only those titles' stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators import forecast
from trendlens.plans import forecast_store
from trendlens.plans.serving import forecast_names
from trendlens.session import materialize

ANSWER_COLUMNS = ["request_id", "channel_title", "date", "predicted_views"]


def serve_forecasts(requests: DataFrame, daily: DataFrame, store_path: str) -> DataFrame:
    spark = requests.sparkSession
    stored = forecast_store.read_store(spark, store_path).select(
        "channel_title", "date", "predicted_views")
    stored_titles = stored.select(F.col("channel_title").alias("name")).distinct() \
        .withColumn("_stored", F.lit(True))
    reqs = (forecast_names(requests).join(stored_titles, "name", "left")
            .withColumn("_compute", F.coalesce(F.col("refresh"), F.lit(False))
                        | F.col("_stored").isNull())
            .select("request_id", "name", "_compute"))
    wanted = reqs.where("_compute").select(F.col("name").alias("channel_title")).distinct()
    fresh = materialize(forecast.forecast(daily.join(wanted, "channel_title", "left_semi")))
    from_fresh = (reqs.where("_compute").join(fresh, reqs["name"] == fresh["channel_title"])
                  .select(*ANSWER_COLUMNS))
    from_store = (reqs.where(~F.col("_compute")).join(stored, reqs["name"] == stored["channel_title"])
                  .select(*ANSWER_COLUMNS))
    answers = materialize(from_fresh.unionByName(from_store))
    forecast_store.save_forecasts(spark, fresh, store_path)
    return answers


def serve_forecasts_in_order(requests: DataFrame, daily: DataFrame,
                             store_path: str) -> tuple[DataFrame, DataFrame]:
    """Answer forecast requests as if taken one by one in (requested_at,
    request_id) order against a store that each computing request updates.

    A request gets a fresh forecast when it asks for a refresh, when nothing
    is stored under its title, or when an earlier request for the title
    refreshed it and the fresh forecast has rows (the store then holds
    those); otherwise it gets the stored rows.  Recomputing a title always
    gives the same rows, so each title is forecast once.  The earliest
    refresh per title is a partially aggregated minimum joined back, never a
    window over all of a popular title's requests.

    Returns (answers, fresh forecasts to save).
    """
    spark = requests.sparkSession
    stored = forecast_store.read_store(spark, store_path).select(
        "channel_title", "date", "predicted_views")
    stored_titles = stored.select(F.col("channel_title").alias("name")).distinct() \
        .withColumn("_stored", F.lit(True))
    reqs = (forecast_names(requests)
            .withColumn("_refresh", F.coalesce(F.col("refresh"), F.lit(False)))
            .withColumn("_at", F.struct("requested_at", "request_id"))
            .select("request_id", "name", "_refresh", "_at"))
    first_refresh = reqs.where("_refresh").groupBy("name").agg(F.min("_at").alias("_first"))
    reqs = reqs.join(stored_titles, "name", "left").join(first_refresh, "name", "left")
    wanted = (reqs.where(F.col("_stored").isNull() | F.col("_first").isNotNull())
              .select(F.col("name").alias("channel_title")).distinct())
    fresh = materialize(forecast.forecast(daily.join(wanted, "channel_title", "left_semi")))
    fresh_titles = fresh.select(F.col("channel_title").alias("name")).distinct() \
        .withColumn("_has_fresh", F.lit(True))
    reqs = reqs.join(fresh_titles, "name", "left")
    use_fresh = (F.col("_refresh") | F.col("_stored").isNull()
                 | (F.col("_has_fresh").isNotNull() & (F.col("_first") < F.col("_at"))))
    reqs = reqs.withColumn("_fresh", F.coalesce(use_fresh, F.lit(False)))
    from_fresh = (reqs.where("_fresh").join(fresh, reqs["name"] == fresh["channel_title"])
                  .select(*ANSWER_COLUMNS))
    from_store = (reqs.where(~F.col("_fresh")).join(stored, reqs["name"] == stored["channel_title"])
                  .select(*ANSWER_COLUMNS))
    return materialize(from_fresh.unionByName(from_store)), fresh


def get_or_compute(daily: DataFrame, names: DataFrame, store_path: str,
                   refresh: bool = False) -> DataFrame:
    """Forecasts for the channel names in ``names`` (column ``name``):
    stored rows where the store has the exact title, otherwise (or for all
    with ``refresh``) freshly computed rows, which are then stored.
    Returns (channel_title, date, predicted_views)."""
    spark = daily.sparkSession
    # Names are exact titles, not URL text: escape '%' so decoding is a no-op.
    requests = (names.select("name").distinct()
                .select(F.monotonically_increasing_id().alias("request_id"),
                             F.current_timestamp().alias("requested_at"),
                             F.lit("forecast").alias("endpoint"),
                             F.regexp_replace("name", "%", "%25").alias("arg"),
                             F.lit(None).cast("int").alias("limit_arg"),
                             F.lit(refresh).alias("refresh")))
    answers = serve_forecasts(requests, daily, store_path)
    return answers.select("channel_title", "date", "predicted_views")
