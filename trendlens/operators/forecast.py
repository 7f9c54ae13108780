"""Seven-day view forecasts for every channel in one distributed pass.

Model, per exact channel title: an AR(1) least-squares line
``daily_views = intercept + slope * previous_row_views`` over the channel's
daily rows, rolled forward recursively.  The whole pipeline is one plan: a
window partitioned by channel builds the lagged pairs, a grouped aggregate
fits every channel at once (no per-channel job, no driver loop), and a
higher-order ``aggregate`` expression unrolls the recursion inside each row.
A channel's daily rows are bounded by the number of publish days, so the
window never holds more than one channel's calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_ROWS = 3
HORIZON = 7
MOST_POOLED = 20    # days of its own at which a channel counts as much as all others, at most


def channel_series(daily: DataFrame, title: str) -> DataFrame:
    """Daily rows of one exact, case-sensitive title (pushed to the scan)."""
    return daily.where(F.col("channel_title") == F.lit(title))


def eligible_series(daily: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Daily rows of titles with at least ``min_rows`` rows (NULL title out).

    The count is a window over the title's rows, the same partitioning the
    lag window that follows uses, so eligibility costs no extra shuffle.
    """
    titled = daily.where(F.col("channel_title").isNotNull())
    rows = F.count(F.lit(1)).over(Window.partitionBy("channel_title"))
    return titled.withColumn("_rows", rows).where(F.col("_rows") >= min_rows).drop("_rows")


def _by_channel_date():
    return Window.partitionBy("channel_title").orderBy(F.col("date").asc_nulls_first())


def with_previous_views(daily: DataFrame) -> DataFrame:
    """Add ``prev_day_views``: the previous row's views (date order, NULL
    date first).  Gaps in the calendar are not filled."""
    titled = daily.where(F.col("channel_title").isNotNull())
    return titled.withColumn("prev_day_views", F.lag("daily_views").over(_by_channel_date()))


def training_pairs(daily: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """(previous views, views) pairs of eligible channels, complete rows only."""
    lagged = with_previous_views(eligible_series(daily, min_rows))
    return (lagged.dropna(subset=["date", "daily_views", "daily_likes", "prev_day_views"])
            .select("channel_title", "date",
                    F.col("prev_day_views").cast("double").alias("prev_day_views"),
                    "daily_views"))


def latest_observation(pairs: DataFrame) -> DataFrame:
    """Date and views of each channel's newest pair."""
    return pairs.groupBy("channel_title").agg(
        F.max("date").alias("last_date"),
        F.max_by("daily_views", "date").alias("last_views"))


def fit_models(pairs: DataFrame) -> DataFrame:
    """Least-squares slope and intercept per channel, plus the start point.

    Views are integers, so the normal-equation sums are taken exactly as
    DECIMAL(38,0): the numerator ``n·Σxy − Σx·Σy`` and denominator
    ``n·Σx² − (Σx)²`` of the slope carry no rounding error and are each
    rounded once to double; ``intercept = (Σy − slope·Σx) / n``.  This is as
    accurate as a streaming covariance, independent of partitioning and of
    the order rows are summed in, and it gives the same doubles on any
    engine that rounds correctly.  A channel whose sums leave DECIMAL(38,0)
    (daily views near the 64-bit limit) is fitted in doubles instead.  When every feature value is equal (one
    pair included) the slope is 0 and the intercept the mean label.
    """
    x = F.col("prev_day_views").cast("decimal(38,0)")
    y = F.col("daily_views").cast("decimal(38,0)")
    fitted = pairs.groupBy("channel_title").agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("_n"),
        F.sum(x).alias("_sx"), F.sum(y).alias("_sy"),
        F.try_sum(F.try_multiply(x, y)).alias("_sxy"), F.try_sum(F.try_multiply(x, x)).alias("_sxx"),
        F.regr_slope("daily_views", "prev_day_views").alias("_slope"),
        F.min("prev_day_views").alias("_xmin"), F.max("prev_day_views").alias("_xmax"),
        F.max("date").alias("last_date"),
        F.max_by("daily_views", "date").alias("last_views"))
    n, sx, sy = (F.col(c) for c in ("_n", "_sx", "_sy"))
    num = F.try_subtract(F.try_multiply(n, F.col("_sxy")), F.try_multiply(sx, sy)).cast("double")
    den = F.try_subtract(F.try_multiply(n, F.col("_sxx")), F.try_multiply(sx, sx)).cast("double")
    flat = F.col("_xmin") == F.col("_xmax")
    slope = F.when(flat, F.lit(0.0)).otherwise(F.coalesce(num / den, F.col("_slope")))
    intercept = (sy.cast("double") - slope * sx.cast("double")) / n.cast("double")
    return fitted.select("channel_title", slope.alias("slope"), intercept.alias("intercept"),
                         "last_date", "last_views")


def predict_next(models: DataFrame) -> DataFrame:
    """One-step prediction from each channel's newest observation."""
    raw = F.col("intercept") + F.col("slope") * F.col("last_views").cast("double")
    return models.select(
        "channel_title", F.date_add("last_date", 1).alias("date"),
        raw.alias("raw_prediction"), F.greatest(raw, F.lit(0.0)).alias("predicted_views"))


def _steps(horizon: int) -> Column:
    """The next ``horizon`` values of a fitted line, each from the one before."""
    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        F.array(F.col("last_views").cast("double")),
        lambda acc, _h: F.concat(
            acc, F.array(F.col("intercept") + F.col("slope") * F.element_at(acc, -1))))
    return F.slice(path, 2, horizon)


def roll_forward(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Recursive forecast: p_h = intercept + slope * p_(h-1), p_0 = last_views.

    The unclamped value feeds the next step; the emitted value is floored at
    zero.  The recursion is folded per row with ``aggregate``, so no step
    needs a job of its own.
    """
    return (models.select("channel_title", "last_date", F.posexplode(_steps(horizon)).alias("_i", "_p"))
            .select("channel_title",
                    (F.col("_i") + 1).cast("int").alias("step"),
                    F.date_add("last_date", F.col("_i") + 1).alias("date"),
                    F.greatest(F.col("_p"), F.lit(0.0)).alias("predicted_views")))


def forecast(daily: DataFrame, horizon: int = HORIZON, min_rows: int = MIN_ROWS,
             channels: DataFrame | list[str] | None = None) -> DataFrame:
    """(channel_title, date, predicted_views) for every forecastable channel,
    or only for ``channels`` (exact titles, as a list or a DataFrame with a
    ``channel_title`` column), which are semi-joined to the series first."""
    if channels is not None:
        if isinstance(channels, list):
            channels = daily.sparkSession.createDataFrame(
                [(c,) for c in channels], "channel_title string")
        daily = daily.join(channels.select("channel_title").distinct(), "channel_title", "left_semi")
    models = fit_models(training_pairs(daily, min_rows))
    return roll_forward(models, horizon).select("channel_title", "date", "predicted_views")


def _split(pairs: DataFrame, holdout: int) -> DataFrame:
    """``pairs`` with their position in the channel (from 1), its number of
    pairs and of test pairs, and whether the pair is for testing."""
    w = Window.partitionBy("channel_title").orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy("channel_title"))
    return pairs.withColumn("_pos", F.row_number().over(w)).withColumn("_n", n).withColumn(
        "_n_test", F.least(F.lit(holdout), F.col("_n") - 1)).withColumn(
        "_is_test", F.col("_pos") > F.col("_n") - F.col("_n_test"))


def backtest(daily: DataFrame, holdout: int = 7, min_rows: int = MIN_ROWS) -> DataFrame:
    """Hold out each channel's latest ``min(holdout, n - 1)`` pairs, fit on the
    rest, roll forward and score the recursion against them (MAE, RMSE).

    Positions come from one window over the channel's pairs (bounded by its
    publish days); the fit is the same grouped regression as ``fit_models``.
    """
    pos = _split(training_pairs(daily, min_rows), holdout).where(F.col("_n") >= 2)
    train = pos.where(~F.col("_is_test"))
    test = pos.where(F.col("_is_test")).select(
        "channel_title", (F.col("_pos") - (F.col("_n") - F.col("_n_test"))).alias("step"),
        F.col("daily_views").cast("double").alias("_actual"))
    models = fit_models(train.select("channel_title", "date", "prev_day_views", "daily_views"))
    sizes = pos.groupBy("channel_title").agg(
        F.first("_n").alias("_n"), F.first("_n_test").alias("_n_test"))
    preds = roll_forward(models, holdout).join(sizes, "channel_title").where(
        F.col("step") <= F.col("_n_test"))
    scored = preds.join(test, ["channel_title", "step"])
    err = F.col("predicted_views") - F.col("_actual")
    return scored.groupBy("channel_title").agg(
        (F.first("_n") - F.first("_n_test")).cast("int").alias("n_train"),
        F.first("_n_test").cast("int").alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"))


def _predictions(fitted: DataFrame, horizon: int) -> DataFrame:
    """Per channel, what each model says of the next ``horizon`` values, as
    three arrays: last, mean and line."""
    return fitted.select("channel_title", "last_date", *(
        F.transform(values, lambda value: F.greatest(value, F.lit(0.0))).alias(name) for name, values in {
            "last": F.array_repeat(F.col("last_views").cast("double"), horizon),
            "mean": F.array_repeat(F.col("mean_views"), horizon), "line": _steps(horizon)}.items()))


def _fit_all(pairs: DataFrame, recent: int) -> DataFrame:
    """:func:`fit_models` with the mean views of each channel's newest pairs."""
    newest = F.slice(F.sort_array(F.collect_list(F.struct("date", "daily_views")), asc=False), 1, recent)
    means = pairs.groupBy("channel_title").agg(newest.alias("_newest")).select(
        "channel_title", (F.aggregate("_newest.daily_views", F.lit(0.0), lambda total, views: total + views)
                          / F.size("_newest")).alias("mean_views"))
    return fit_models(pairs).join(means, "channel_title")


def best_model(pairs: DataFrame, horizon: int = HORIZON, holdout: int = 7) -> DataFrame:
    """Forecast each channel with the model that would have forecast its latest
    pairs best.

    'last' repeats the newest views, 'mean' the mean of the newest 7 pairs, and
    'line' is the fitted line.  Each is tested on the channel's last
    ``min(holdout, n - 1)`` pairs, predicted from the others; of models within
    a relative 1e-9 of the least mean absolute error, the first named wins.  A
    channel with one pair takes 'last', with a null error.

    ``pairs`` are read several times and should be stored.  All channels are
    tested and forecast in one plan; a channel's pairs are bounded by its
    publish days.
    """
    split = _split(pairs, holdout)
    own = ["channel_title", "date", "prev_day_views", "daily_views"]
    tested = _predictions(_fit_all(split.where(~F.col("_is_test")).select(own), 7), holdout).drop("last_date")
    actual = split.where("_is_test").groupBy("channel_title").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "daily_views"))).alias("_actual"))

    def error(name: str) -> Column:
        apart = F.zip_with("_actual.daily_views", F.slice(name, 1, F.size("_actual")), lambda a, b: F.abs(a - b))
        return F.struct(F.lit(name).alias("model"), (F.aggregate(apart, F.lit(0.0), lambda total, value: total + value)
                                                     / F.size("_actual")).alias("mae"))

    errors = F.array(error("last"), error("mean"), error("line"))
    least = F.array_min("_errors.mae")
    chosen = tested.join(actual, "channel_title").select("channel_title", errors.alias("_errors")).select(
        "channel_title", F.filter("_errors", lambda e: e["mae"] <= least * (1 + 1e-9))[0].alias("_best"))
    found = _predictions(_fit_all(pairs, 7), horizon).join(chosen, "channel_title", "left")
    model = F.coalesce("_best.model", F.lit("last"))
    values = F.when(model == "line", F.col("line")).when(model == "mean", F.col("mean")).otherwise(F.col("last"))
    return found.select("channel_title", "last_date", model.alias("model"), F.col("_best.mae").alias("mae"),
                        F.posexplode(values).alias("_i", "predicted_views")).select(
        "channel_title", F.date_add("last_date", F.col("_i") + 1).alias("date"), "model", "mae", "predicted_views")


def pooled(pairs: DataFrame, horizon: int = HORIZON, holdout: int = 7) -> DataFrame:
    """Forecast each channel from its own days and from all channels together.

    A channel's forecast is its usual level, the mean logarithm of its daily
    views, pulled towards that of all channels.  The pull follows from the data:
    the more days of one channel differ compared to whole channels, and the
    fewer days a channel has, the stronger it is.  Forecasts thus stay between
    the channel's views and the common level, however few its days.

    Returns (channel_title, date, actual_views, predicted_views): each
    channel's last ``min(holdout, n - 1)`` pairs as forecast from all channels'
    earlier ones, and the ``horizon`` days after its newest pair, forecast from
    all pairs.  ``pairs`` are read several times and should be stored.
    """
    split = _split(pairs, holdout)
    tested = split.where("_is_test").join(_levels(split.where(~F.col("_is_test"))), "channel_title")
    days = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    future = _levels(pairs).select("channel_title", "last_date", "_level", days.alias("_day"))
    return tested.select("channel_title", "date", F.col("daily_views").alias("actual_views"),
                         F.col("_level").alias("predicted_views")).union(
        future.select("channel_title", F.date_add("last_date", F.col("_day")), F.lit(None).cast("bigint"), "_level"))


def _levels(pairs: DataFrame) -> DataFrame:
    """(channel_title, last_date, _level): the views to expect of each channel."""
    size = F.log1p(F.greatest(F.col("daily_views"), F.lit(0)).cast("double"))
    channels = pairs.groupBy("channel_title").agg(
        F.count("*").alias("_days"), F.avg(size).alias("_mean"), F.var_pop(size).alias("_spread"),
        F.max("date").alias("last_date"))
    # Variance of days within channels, and of the channels themselves.
    within = F.sum(F.col("_spread") * F.col("_days")) / F.greatest(F.sum(F.col("_days") - 1), F.lit(1))
    common, apart, inside, per_channel = channels.agg(
        F.avg("_mean"), F.var_pop("_mean"), within, F.avg(1 / F.col("_days"))).first()
    own = max(apart - inside * per_channel, inside / MOST_POOLED) if inside else 1.0
    weight = F.col("_days") / (F.col("_days") + F.lit((inside or 0.0) / own))
    return channels.select("channel_title", "last_date", F.expm1(
        weight * F.col("_mean") + (1 - weight) * F.lit(common)).alias("_level"))


def saved_forecast_error(saved: DataFrame, daily: DataFrame) -> DataFrame:
    """Per stored title: days compared, mean absolute error and bias of its
    stored predictions against the views later observed on those days."""
    stored = (saved.where(F.col("predicted_views").isNotNull())
              .select("channel_title", "date", "predicted_views").distinct())
    observed = daily.where(F.col("daily_views").isNotNull()).select(
        "channel_title", "date", "daily_views")
    diff = F.col("predicted_views") - F.col("daily_views").cast("double")
    return (stored.join(observed, ["channel_title", "date"])
            .groupBy("channel_title")
            .agg(F.count(F.lit(1)).alias("days"), F.avg(F.abs(diff)).alias("mae"),
                 F.avg(diff).alias("bias")))
