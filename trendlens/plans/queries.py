"""Ready-made queries over a folder of input tables.

Each function takes a session and the folder holding ``trending_raw``,
``trending_files``, ``api_requests`` and ``saved_forecasts`` (one Parquet
table each) and returns a DataFrame.  Queries that store tables write them
to a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import approx, clean, forecast, growth, lookup, metrics, reports, videos
from trendlens.plans import forecast_store, incremental, serving
from trendlens.session import materialize, work_dir
from trendlens.sources import json_records
from trendlens.sources.tables import read_table, table_path, write_table, write_videos

# Parameters of the single-channel queries.
FORECAST_CHANNEL = "Brightfold Daily Mix"
SERIES_TITLE = "Velora Kitchen"
HISTORY_NAME = " velora KITCHEN "
TITLE_PATTERN = "kitchen$"
HISTORY_FALLBACK_NAME = "kitchen"
SEARCH_QUERY = "news"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trending_raw")


def _videos(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_videos(_raw(spark, root))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_views(_videos(spark, root))


def _fixed_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily series materialised once (a reliable checkpoint), for plans
    that read it several times and for runs that need it fixed."""
    return materialize(_daily(spark, root))


def _categories(spark: SparkSession, root: str) -> DataFrame:
    return metrics.category_engagement(_videos(spark, root))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_requests")


def _saved(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "saved_forecasts")


# --- cleaning -------------------------------------------------------------

def clean_videos(spark: SparkSession, root: str) -> DataFrame:
    """Typed video rows: BIGINT counters, publish instant and engagement ratio; every row and column kept."""
    return _videos(spark, root)


def cast_counters(spark: SparkSession, root: str) -> DataFrame:
    """Identity columns with views, likes and comments typed as BIGINT (bad text is NULL)."""
    return clean.counter_columns(_raw(spark, root))


def parse_publish_time(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct publish-time text with the instant it denotes (NULL when it is not ISO-8601)."""
    return clean.publish_time_values(_raw(spark, root))


def engagement_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per record: typed counters and (likes + comments) / views."""
    return clean.engagement_rate(_raw(spark, root))


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Per typed field: how many values were missing, failed to parse, or parsed."""
    return clean.cleaning_report(_raw(spark, root))


# --- summaries ------------------------------------------------------------

def channel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total views and likes per exact channel title."""
    return metrics.channel_totals(_videos(spark, root))


def distinct_channels(spark: SparkSession, root: str) -> DataFrame:
    """The distinct exact titles of the daily series."""
    return metrics.distinct_channels(_daily(spark, root))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of the summed mean engagement (the pie slices)."""
    return metrics.category_share(_categories(spark, root))


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by mean engagement, as the category endpoint serves them."""
    return metrics.category_ranking(_categories(spark, root))


def daily_feed(spark: SparkSession, root: str) -> DataFrame:
    """All daily rows by title then date, the date as text (the trend chart's feed)."""
    return metrics.daily_feed(_daily(spark, root))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Views, likes and channel rows per publish day over all channels."""
    return metrics.daily_totals(_daily(spark, root))


def top_channels_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The ten titles with the most views in each market."""
    return metrics.top_channels_by_country(_videos(spark, root))


def category_engagement_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean engagement and total views per market and category."""
    return metrics.category_engagement_by_country(_videos(spark, root))


def video_trending_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per video and market: first and last trending day, days, records, peak views."""
    return videos.video_trending_summary(_videos(spark, root))


def channel_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: distinct (video, market) pairs and the sum of their peak views."""
    return videos.channel_reach(_videos(spark, root))


def category_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean engagement and total views per category and publish day (the category chart's time axis)."""
    return metrics.category_by_day(_videos(spark, root))


def channel_directory(spark: SparkSession, root: str) -> DataFrame:
    """Real channels with their usual spelling and totals, stored as the channels table and read back."""
    folder = work_dir(spark, "summaries")
    write_table(videos.channel_directory(_videos(spark, root)), folder, "channels")
    return read_table(spark, folder, "channels")


def chart_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per title, at most 30 daily rows that keep the shape of its line."""
    return reports.chart_feed(_daily(spark, root))


def channel_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: the change of daily views from row to row and its 7-day mean."""
    return metrics.channel_growth(_daily(spark, root))


def channel_views_gained(spark: SparkSession, root: str) -> DataFrame:
    """Views that each channel's videos gained from one trending day to the next."""
    return videos.channel_views_gained(_videos(spark, root))


def market_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per ordered pair of markets: videos that trended in the first one earlier, and by how many days."""
    return videos.market_spread(_videos(spark, root))


def tag_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: videos and channels that use it, and the views those videos reached."""
    return videos.tag_performance(_videos(spark, root))


def video_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One row per video with its usual details, stored and read back."""
    folder = work_dir(spark, "summaries")
    write_table(videos.video_catalogue(_videos(spark, root)), folder, "video_catalogue")
    return read_table(spark, folder, "video_catalogue")


def publish_timing(spark: SparkSession, root: str) -> DataFrame:
    """Per market, weekday and hour of publishing: how soon videos trended, and their views."""
    return videos.publish_timing(_videos(spark, root), video_catalogue(spark, root))


# --- reports --------------------------------------------------------------

def count_labels(spark: SparkSession, root: str) -> DataFrame:
    """Compact K/M label for every channel's total views."""
    return reports.count_labels(metrics.channel_totals(_videos(spark, root)))


def percent_labels(spark: SparkSession, root: str) -> DataFrame:
    """Engagement and pie-share percentage labels per category."""
    return reports.percent_labels(metrics.category_share(_categories(spark, root)))


def leaderboard_report(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's top-20 table with a views label."""
    return reports.leaderboard_report(metrics.top_channels(_videos(spark, root)))


def category_report(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's category table: name, engagement percent, share percent."""
    return reports.category_report(_categories(spark, root))


def channel_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per forecast channel: actual daily views then predicted views, for the channel chart."""
    daily = _fixed_daily(spark, root)
    return reports.timeline(daily, forecast.forecast(daily))


# --- forecasting ----------------------------------------------------------

def channel_series(spark: SparkSession, root: str, title: str = SERIES_TITLE) -> DataFrame:
    """The daily rows of one exact, case-sensitive title."""
    return forecast.channel_series(_daily(spark, root), title)


def eligible_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows of titles with at least three daily rows."""
    return forecast.eligible_series(_daily(spark, root))


def lag_feature(spark: SparkSession, root: str) -> DataFrame:
    """Each daily row with the previous row's views of the same title."""
    return forecast.with_previous_views(_daily(spark, root))


def training_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(previous views, views) regression pairs of eligible titles."""
    return forecast.training_pairs(_daily(spark, root))


def fit_models(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares AR(1) line per title, with the observation to forecast from."""
    return forecast.fit_models(forecast.training_pairs(_daily(spark, root)))


def latest_observation(spark: SparkSession, root: str) -> DataFrame:
    """Per title, the date and views of its newest training pair."""
    return forecast.latest_observation(forecast.training_pairs(_daily(spark, root)))


def predict_next(spark: SparkSession, root: str) -> DataFrame:
    """One-step prediction per title: the day after its newest observation."""
    return forecast.predict_next(fit_models(spark, root))


def roll_forward(spark: SparkSession, root: str) -> DataFrame:
    """Seven recursive forecast steps per fitted title, floored at zero."""
    return forecast.roll_forward(fit_models(spark, root), forecast.HORIZON)


def forecast_all(spark: SparkSession, root: str) -> DataFrame:
    """Forecast every channel and save the forecasts into the forecast store
    (seeded with the stored forecasts), replacing those channels' rows."""
    result = materialize(forecast.forecast(_daily(spark, root)))
    forecast_store.save_forecasts(spark, result, _seeded_store(spark, root))
    return result


def forecast_long_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day recursive forecast per title (the same model rolled further)."""
    return forecast.forecast(_daily(spark, root), horizon=30)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast accuracy per title on its latest seven held-out pairs (MAE, RMSE)."""
    return forecast.backtest(_daily(spark, root))


def forecast_best_model(spark: SparkSession, root: str) -> DataFrame:
    """Seven days per title from the model that would have forecast its latest days best."""
    return forecast.best_model(materialize(forecast.training_pairs(_daily(spark, root))))


def video_views_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each trending video's count one day ahead, over the last 28 days, from a
    model that learnt from all earlier ones and is stored for later runs."""
    examples = materialize(growth.growth_examples(growth.readings(_videos(spark, root))))
    test_day, folder = growth.first_test_day(examples), work_dir(spark, "models")
    write_table(growth.learn_growth(examples.where(F.col("date") < F.lit(test_day))), folder, "growth")
    return growth.predict_growth(examples.where(F.col("date") >= F.lit(test_day)), read_table(spark, folder, "growth"))


def forecast_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Steady forecasts per title, learnt from all titles together, with those of its latest days to compare."""
    return forecast.pooled(materialize(forecast.training_pairs(_daily(spark, root))))


def saved_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Per stored title: days compared, MAE and bias of its stored predictions."""
    return forecast.saved_forecast_error(_saved(spark, root), _daily(spark, root))


def _seeded_store(spark: SparkSession, root: str) -> str:
    """A fresh forecast store holding the given saved forecasts."""
    path = work_dir(spark, "forecast-store")
    forecast_store.create_store(_saved(spark, root), path)
    return path


def forecast_channel(spark: SparkSession, root: str, channel: str = FORECAST_CHANNEL) -> DataFrame:
    """Forecast one exact title and store it, replacing its earlier forecast."""
    daily = forecast.channel_series(_daily(spark, root), channel)
    result = materialize(forecast.forecast(daily))
    forecast_store.save_forecasts(spark, result, _seeded_store(spark, root))
    return result


def forecast_store_save(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the forecasts of every stored title and save them."""
    path = _seeded_store(spark, root)
    stored_titles = _saved(spark, root).select("channel_title").distinct()
    daily = _daily(spark, root).join(stored_titles, "channel_title", "left_semi")
    forecast_store.save_forecasts(spark, forecast.forecast(daily), path)
    return forecast_store.read_store(spark, path).select("channel_title", "date", "predicted_views")


def serve_forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged forecast request from the store, computing and
    saving only what is missing or asked to refresh."""
    from trendlens.plans.forecasting import serve_forecasts
    path = _seeded_store(spark, root)
    return serve_forecasts(_requests(spark, root), _daily(spark, root), path)


def missing_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Requested channel names with no stored forecast under that exact title."""
    return serving.missing_forecasts(_requests(spark, root), _saved(spark, root))


# --- lookups and serving ----------------------------------------------------

def history_exact(spark: SparkSession, root: str, name: str = HISTORY_NAME) -> DataFrame:
    """History of one typed name matched after trimming and lower-casing both sides."""
    return lookup.history_exact(_daily(spark, root), name)


def channel_history(spark: SparkSession, root: str, name: str = HISTORY_FALLBACK_NAME) -> DataFrame:
    """History of one typed name: exact match first, pattern match as fallback."""
    return lookup.channel_history(_fixed_daily(spark, root), name)


def search_channels(spark: SparkSession, root: str, q: str = SEARCH_QUERY) -> DataFrame:
    """Up to 20 titles matching one search query."""
    return lookup.search_channels(_daily(spark, root), q)


def pattern_match_titles(spark: SparkSession, root: str, pattern: str = TITLE_PATTERN) -> DataFrame:
    """Distinct titles whose lower-cased text contains a match of a regular expression."""
    return lookup.pattern_match_titles(_daily(spark, root), pattern)


def resolve_channels(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct typed history name resolved to titles (exact, else pattern)."""
    keys = serving.history_keys(_requests(spark, root)).select("query")
    return lookup.resolve_channels(keys, _fixed_daily(spark, root))


def serve_history_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged history request with the daily rows its name resolves to."""
    return serving.answer_history(_requests(spark, root), _fixed_daily(spark, root))


def serve_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged search with up to 20 matching titles."""
    return serving.answer_search(_requests(spark, root), _daily(spark, root))


def search_literal(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged search treating the query as plain text."""
    return serving.answer_search(_requests(spark, root), _daily(spark, root), mode="literal")


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged search with its 20 most relevant channels, rare words weighing more."""
    return serving.answer_ranked_search(_requests(spark, root), materialize(videos.channel_directory(_videos(spark, root))))


def suggest_channel_names(spark: SparkSession, root: str) -> DataFrame:
    """Per requested name that no channel bears, the channels at most two typing errors away."""
    return serving.suggested_names(_requests(spark, root), materialize(videos.channel_directory(_videos(spark, root))))


def serve_leaderboard_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged top-channels request from the top-50 leaderboard."""
    return serving.answer_leaderboard(_requests(spark, root), metrics.top_channels(_videos(spark, root)))


def request_resolution_report(spark: SparkSession, root: str) -> DataFrame:
    """Per history request: exact, pattern, invalid or no match, and how many titles."""
    return serving.resolution_report(_requests(spark, root), _fixed_daily(spark, root))


def channel_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per history request: the channel page's chart rows (history, then forecast)."""
    daily = _fixed_daily(spark, root)

    def forecasts_for(names: DataFrame) -> DataFrame:
        return forecast.forecast(daily.join(names, "channel_title", "left_semi"))

    return serving.page_rows(_requests(spark, root), daily, forecasts_for)


# --- sources and sinks ------------------------------------------------------


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store the cleaned videos and read them back."""
    videos = _videos(spark, root)
    out = work_dir(spark, "roundtrip")
    write_table(videos, out, "videos")
    return read_table(spark, out, "videos")


def json_records_export(spark: SparkSession, root: str) -> DataFrame:
    """Export leaderboard, daily feed and category ranking as JSON lines; return the records."""
    videos = _videos(spark, root)
    daily = metrics.daily_views(videos)
    sources = {
        "leaderboard": reports.leaderboard_report(metrics.top_channels(videos)).drop("views_label"),
        "daily_feed": metrics.daily_feed(daily),
        "category_ranking": metrics.category_ranking(metrics.category_engagement(videos)),
    }
    return json_records.export_and_read(sources, work_dir(spark, "json"))


# --- approximate summaries ---------------------------------------------------

def approx_distinct_videos_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct videos per title (HLL sketch)."""
    return approx.approx_distinct_videos(_raw(spark, root))


def approx_distinct_channels(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct titles (HLL sketch)."""
    return approx.approx_distinct_channels(_raw(spark, root))


def approx_engagement_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of engagement per category."""
    return approx.approx_engagement_quantiles(_videos(spark, root))


def approx_top_channels(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top 50 from bounded-memory per-task summaries."""
    return approx.approx_top_channels(_videos(spark, root))


# --- streaming ---------------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = work_dir(spark, label)
    return f"{base}/table", f"{base}/checkpoint"
