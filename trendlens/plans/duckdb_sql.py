"""DuckDB SQL stating what the queries with a fixed answer return.

Each constant is one self-contained query over the input tables registered
as views under their own names (``trending_raw``, ``api_requests``,
``saved_forecasts``).  The test suite runs them next to the Spark queries
and compares the results; they are a second, independent statement of the
rules, not part of the Spark plans.
"""

from __future__ import annotations

_COUNTER = r"^[+-]?(\d+\.?\d*|\.\d+)$"
_ISO = (r"^(\d{4})-(\d{2})-(\d{2})"
        r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$")


def counter_sql(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (f"CASE WHEN regexp_matches({t}, '{_COUNTER}') THEN TRY_CAST("
            f"regexp_extract({t}, '^([+-]?)', 1) || "
            f"coalesce(nullif(regexp_extract({t}, '^[+-]?(\\d*)', 1), ''), '0') AS BIGINT) END")


def iso_sql(col: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({col}, '{_ISO}', {i})"
    local = (f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || "
             f"coalesce(nullif({g(4)}, ''), '00') || ':' || coalesce(nullif({g(5)}, ''), '00') || ':' || "
             f"coalesce(nullif({g(6)}, ''), '00') || '.' || rpad(left({g(7)}, 6), 6, '0'), "
             f"'%Y-%m-%d %H:%M:%S.%f')")
    offset = (f"CASE WHEN {g(8)} IN ('', 'Z') THEN 0 ELSE "
              f"(CASE WHEN left({g(8)}, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substr({g(8)}, 2, 2) AS INTEGER) * 60 + CAST(substr({g(8)}, 5, 2) AS INTEGER)) END")
    return (f"CASE WHEN regexp_matches({col}, '{_ISO}') "
            f"THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END")


CLEAN_VIDEOS = f"""
SELECT video_id, trending_date, title, channel_title, category_id, publish_time, tags,
       views, likes, dislikes, comment_count, thumbnail_link, comments_disabled,
       ratings_disabled, video_error_or_removed, description, country, comments,
       publish_time_ts,
       CASE WHEN views <> 0 THEN (CAST(likes AS DOUBLE) + CAST(comments AS DOUBLE)) / CAST(views AS DOUBLE) END
         AS engagement
FROM (
  SELECT * REPLACE ({counter_sql('views')} AS views, {counter_sql('likes')} AS likes),
         {counter_sql('comment_count')} AS comments,
         {iso_sql('publish_time')} AS publish_time_ts
  FROM trending_raw)
"""

CAST_COUNTERS = f"""
SELECT video_id, trending_date, country, {counter_sql('views')} AS views,
       {counter_sql('likes')} AS likes, {counter_sql('comment_count')} AS comments
FROM trending_raw
"""

PUBLISH_TIME_VALUES = f"""
SELECT publish_time, {iso_sql('publish_time')} AS publish_time_ts
FROM (SELECT DISTINCT publish_time FROM trending_raw)
"""

ENGAGEMENT_RATE = f"""
SELECT video_id, trending_date, country, views, likes, comments,
       CASE WHEN views <> 0 THEN (CAST(likes AS DOUBLE) + CAST(comments AS DOUBLE)) / CAST(views AS DOUBLE) END
         AS engagement
FROM ({CAST_COUNTERS})
"""

CLEANING_REPORT = f"""
WITH p AS (
  SELECT views, likes, comment_count, publish_time,
         {counter_sql('views')} AS v, {counter_sql('likes')} AS l,
         {counter_sql('comment_count')} AS c, {iso_sql('publish_time')} AS t
  FROM trending_raw)
SELECT 'views' AS field, count(*) FILTER (WHERE views IS NULL) AS missing,
       count(*) FILTER (WHERE views IS NOT NULL AND v IS NULL) AS failed, count(v) AS parsed FROM p
UNION ALL
SELECT 'likes', count(*) FILTER (WHERE likes IS NULL),
       count(*) FILTER (WHERE likes IS NOT NULL AND l IS NULL), count(l) FROM p
UNION ALL
SELECT 'comment_count', count(*) FILTER (WHERE comment_count IS NULL),
       count(*) FILTER (WHERE comment_count IS NOT NULL AND c IS NULL), count(c) FROM p
UNION ALL
SELECT 'publish_time', count(*) FILTER (WHERE publish_time IS NULL),
       count(*) FILTER (WHERE publish_time IS NOT NULL AND t IS NULL), count(t) FROM p
"""

CHANNEL_TOTALS = f"""
SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(likes) AS BIGINT) AS total_likes
FROM ({CLEAN_VIDEOS}) GROUP BY channel_title
"""

TOP_CHANNELS = f"""
SELECT * FROM ({CHANNEL_TOTALS})
ORDER BY total_views DESC NULLS LAST, channel_title ASC NULLS FIRST LIMIT 50
"""

DAILY_VIEWS = f"""
SELECT channel_title, CAST(publish_time_ts AS DATE) AS date,
       CAST(sum(views) AS BIGINT) AS daily_views, CAST(sum(likes) AS BIGINT) AS daily_likes
FROM ({CLEAN_VIDEOS}) GROUP BY 1, 2
"""

CATEGORY_ENGAGEMENT = f"""
SELECT category_id, avg(engagement) AS avg_engagement, CAST(sum(views) AS BIGINT) AS sum_views
FROM ({CLEAN_VIDEOS}) GROUP BY category_id
"""

DISTINCT_CHANNELS = f"SELECT DISTINCT channel_title FROM ({DAILY_VIEWS})"

CATEGORY_SHARE = f"""
SELECT category_id, avg_engagement,
       CASE WHEN sum(avg_engagement) OVER () <> 0
            THEN avg_engagement / sum(avg_engagement) OVER () END AS share
FROM ({CATEGORY_ENGAGEMENT})
"""

CATEGORY_RANKING = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_engagement DESC NULLS LAST, category_id ASC NULLS FIRST) AS INTEGER)
         AS rank, category_id, avg_engagement, sum_views
FROM ({CATEGORY_ENGAGEMENT})
"""

DAILY_FEED = f"""
SELECT channel_title, strftime(date, '%Y-%m-%d') AS date, daily_views, daily_likes
FROM ({DAILY_VIEWS}) ORDER BY channel_title ASC NULLS FIRST, date ASC NULLS FIRST
"""

DAILY_TOTALS = f"""
SELECT date, CAST(sum(daily_views) AS BIGINT) AS total_views,
       CAST(sum(daily_likes) AS BIGINT) AS total_likes, count(*) AS channels
FROM ({DAILY_VIEWS}) GROUP BY date
"""

TOP_CHANNELS_BY_COUNTRY = f"""
SELECT country, rank, channel_title, total_views, total_likes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country
              ORDER BY total_views DESC NULLS LAST, channel_title ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT country, channel_title, CAST(sum(views) AS BIGINT) AS total_views,
               CAST(sum(likes) AS BIGINT) AS total_likes
        FROM ({CLEAN_VIDEOS}) GROUP BY 1, 2))
WHERE rank <= 10
"""

CATEGORY_ENGAGEMENT_BY_COUNTRY = f"""
SELECT country, category_id, avg(engagement) AS avg_engagement, CAST(sum(views) AS BIGINT) AS sum_views
FROM ({CLEAN_VIDEOS}) GROUP BY 1, 2
"""

VIDEO_TRENDING_SUMMARY = f"""
WITH v AS (
  SELECT video_id, country, views,
         CASE WHEN regexp_matches(trending_date, '^(\\d{{2}})\\.(\\d{{2}})\\.(\\d{{2}})$')
              THEN try_strptime('20' || trending_date, '%Y.%d.%m') END AS day
  FROM ({CLEAN_VIDEOS}))
SELECT video_id, country, CAST(min(day) AS DATE) AS first_day, CAST(max(day) AS DATE) AS last_day,
       count(DISTINCT day) AS days, count(*) AS records, max(views) AS peak_views
FROM v GROUP BY 1, 2
"""

CHANNEL_REACH = f"""
SELECT channel_title, count(*) AS videos, CAST(sum(peak) AS BIGINT) AS reach_views
FROM (SELECT channel_title, video_id, country, max(views) AS peak
      FROM ({CLEAN_VIDEOS}) WHERE channel_title IS NOT NULL AND video_id IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1
"""

CHANNEL_SERIES = f"SELECT * FROM ({DAILY_VIEWS}) WHERE channel_title = 'Velora Kitchen'"

ELIGIBLE_SERIES = f"""
SELECT channel_title, date, daily_views, daily_likes FROM (
  SELECT *, count(*) OVER (PARTITION BY channel_title) AS n
  FROM ({DAILY_VIEWS}) WHERE channel_title IS NOT NULL)
WHERE n >= 3
"""

LAG_FEATURE = f"""
SELECT channel_title, date, daily_views, daily_likes,
       lag(daily_views) OVER (PARTITION BY channel_title ORDER BY date ASC NULLS FIRST) AS prev_day_views
FROM ({DAILY_VIEWS}) WHERE channel_title IS NOT NULL
"""

TRAINING_PAIRS = f"""
SELECT channel_title, date, CAST(prev_day_views AS DOUBLE) AS prev_day_views, daily_views FROM (
  SELECT *, lag(daily_views) OVER (PARTITION BY channel_title ORDER BY date ASC NULLS FIRST) AS prev_day_views
  FROM ({ELIGIBLE_SERIES}))
WHERE date IS NOT NULL AND daily_views IS NOT NULL AND daily_likes IS NOT NULL AND prev_day_views IS NOT NULL
"""

LATEST_OBSERVATION = f"""
SELECT channel_title, max(date) AS last_date, arg_max(daily_views, date) AS last_views
FROM ({TRAINING_PAIRS}) GROUP BY channel_title
"""

FIT_MODELS = f"""
SELECT channel_title,
       CASE WHEN xmin = xmax THEN 0.0 ELSE CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END
         AS slope,
       (CAST(sy AS DOUBLE) - (CASE WHEN xmin = xmax THEN 0.0
                                   ELSE CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END)
                             * CAST(sx AS DOUBLE)) / CAST(n AS DOUBLE) AS intercept,
       last_date, last_views
FROM (
  SELECT channel_title, CAST(count(*) AS DECIMAL(38,0)) AS n,
         sum(CAST(prev_day_views AS DECIMAL(38,0))) AS sx, sum(CAST(daily_views AS DECIMAL(38,0))) AS sy,
         sum(CAST(prev_day_views AS DECIMAL(38,0)) * CAST(daily_views AS DECIMAL(38,0))) AS sxy,
         sum(CAST(prev_day_views AS DECIMAL(38,0)) * CAST(prev_day_views AS DECIMAL(38,0))) AS sxx,
         min(prev_day_views) AS xmin, max(prev_day_views) AS xmax,
         max(date) AS last_date, arg_max(daily_views, date) AS last_views
  FROM ({TRAINING_PAIRS}) GROUP BY channel_title)
"""

PREDICT_NEXT = f"""
SELECT channel_title, CAST(last_date + 1 AS DATE) AS date,
       intercept + slope * CAST(last_views AS DOUBLE) AS raw_prediction,
       greatest(intercept + slope * CAST(last_views AS DOUBLE), 0.0) AS predicted_views
FROM ({FIT_MODELS})
"""


def _roll(horizon: int, source: str = FIT_MODELS) -> str:
    return f"""
WITH RECURSIVE m AS ({source}),
roll(channel_title, step, p) AS (
  SELECT channel_title, 0, CAST(last_views AS DOUBLE) FROM m
  UNION ALL
  SELECT r.channel_title, r.step + 1, m.intercept + m.slope * r.p
  FROM roll r JOIN m ON r.channel_title = m.channel_title WHERE r.step < {horizon})
SELECT r.channel_title, CAST(r.step AS INTEGER) AS step, CAST(m.last_date + r.step AS DATE) AS date,
       greatest(r.p, 0.0) AS predicted_views
FROM roll r JOIN m ON r.channel_title = m.channel_title WHERE r.step >= 1
"""


ROLL_FORWARD = _roll(7)
FORECAST_ALL = f"SELECT channel_title, date, predicted_views FROM ({_roll(7)})"
FORECAST_LONG_HORIZON = f"SELECT channel_title, date, predicted_views FROM ({_roll(30)})"
FORECAST_CHANNEL = f"SELECT * FROM ({FORECAST_ALL}) WHERE channel_title = 'Brightfold Daily Mix'"

CHANNEL_TIMELINE = f"""
SELECT channel_title, strftime(date, '%Y-%m-%d') AS date, daily_views AS actual, CAST(NULL AS DOUBLE) AS predicted
FROM ({DAILY_VIEWS}) WHERE channel_title IN (SELECT channel_title FROM ({FORECAST_ALL}))
UNION ALL
SELECT channel_title, strftime(date, '%Y-%m-%d'), CAST(NULL AS BIGINT), predicted_views FROM ({FORECAST_ALL})
"""

SAVED_FORECAST_ERROR = f"""
SELECT s.channel_title, count(*) AS days,
       avg(abs(s.predicted_views - d.daily_views)) AS mae, avg(s.predicted_views - d.daily_views) AS bias
FROM (SELECT DISTINCT channel_title, date, predicted_views FROM saved_forecasts
      WHERE predicted_views IS NOT NULL) s
JOIN ({DAILY_VIEWS}) d ON s.channel_title = d.channel_title AND s.date = d.date
WHERE d.daily_views IS NOT NULL
GROUP BY s.channel_title
"""

SERVE_LEADERBOARD_REQUESTS = f"""
WITH board AS (
  SELECT CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, channel_title ASC NULLS FIRST) AS INTEGER)
           AS rank, * FROM ({TOP_CHANNELS})),
req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'top-channels')
SELECT req.request_id, board.rank, board.channel_title, board.total_views, board.total_likes
FROM req JOIN board ON board.rank <= least(coalesce(req.limit_arg, 20), 50)
"""

FORECAST_BACKTEST = f"""
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY channel_title ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY channel_title) AS n
  FROM ({TRAINING_PAIRS})),
s AS (SELECT *, least(7, n - 1) AS n_test FROM p WHERE n >= 2),
train AS (SELECT channel_title, date, prev_day_views, daily_views FROM s WHERE pos <= n - n_test),
test AS (SELECT channel_title, pos - (n - n_test) AS step, CAST(daily_views AS DOUBLE) AS actual,
                n - n_test AS n_train, n_test FROM s WHERE pos > n - n_test),
fc AS ({_roll(7, "SELECT * FROM (" + FIT_MODELS.replace(TRAINING_PAIRS, "SELECT * FROM train") + ")")})
SELECT t.channel_title, CAST(any_value(t.n_train) AS INTEGER) AS n_train, CAST(any_value(t.n_test) AS INTEGER) AS n_test,
       avg(abs(f.predicted_views - t.actual)) AS mae, sqrt(avg((f.predicted_views - t.actual) ^ 2)) AS rmse
FROM test t JOIN fc f ON t.channel_title = f.channel_title AND t.step = f.step
GROUP BY t.channel_title
"""

def fixed_sql(x: str, decimals: int) -> str:
    """x with exactly ``decimals`` decimals, the exact binary value rounded
    half up (exact ties are the doubles m / 2^(decimals+1) with m odd)."""
    scale = float(2 ** (decimals + 1))
    v = f"(CAST({x} AS DOUBLE) + 0.0)"
    tie = f"({v} * {scale} = floor({v} * {scale}) AND abs(({v} * {scale}) % 2) = 1)"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {tie} "
            f"THEN printf('%.{decimals}f', round({v}, {decimals})) "
            f"ELSE printf('%.{decimals}f', {v}) END")


def count_label_sql(n: str) -> str:
    d = f"CAST({n} AS DOUBLE)"
    return (f"CASE WHEN {n} IS NULL THEN NULL "
            f"WHEN {d} >= 1000000 THEN {fixed_sql(d + ' / 1000000.0', 1)} || 'M' "
            f"WHEN {d} >= 1000 THEN {fixed_sql(d + ' / 1000.0', 1)} || 'K' "
            f"ELSE CAST({n} AS VARCHAR) END")


def percent_label_sql(x: str, decimals: int) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {fixed_sql(f'CAST({x} AS DOUBLE) * 100.0', decimals)} || '%' END"


COUNT_LABELS = f"""
SELECT channel_title, total_views, {count_label_sql('total_views')} AS views_label
FROM ({CHANNEL_TOTALS})
"""

PERCENT_LABELS = f"""
SELECT category_id, {percent_label_sql('avg_engagement', 2)} AS engagement_pct,
       {percent_label_sql('share', 1)} AS share_pct
FROM ({CATEGORY_SHARE})
"""

LEADERBOARD_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, channel_title ASC NULLS FIRST) AS INTEGER)
         AS rank, channel_title, total_views, total_likes, {count_label_sql('total_views')} AS views_label
FROM ({TOP_CHANNELS})
ORDER BY rank LIMIT 20
"""

CATEGORY_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_engagement DESC NULLS LAST, category_id ASC NULLS FIRST) AS INTEGER)
         AS rank,
       CASE WHEN category_id IS NULL THEN NULL ELSE 'Category ' || category_id END AS label,
       {percent_label_sql('avg_engagement', 2)} AS engagement_pct,
       {percent_label_sql('share', 1)} AS share_pct
FROM ({CATEGORY_SHARE})
"""

FORECAST_STORE_SAVE = f"""
WITH fa AS ({FORECAST_ALL}),
st AS (SELECT channel_title, date, predicted_views FROM saved_forecasts)
SELECT channel_title, date, predicted_views FROM fa
WHERE channel_title IN (SELECT channel_title FROM st)
UNION ALL
SELECT channel_title, date, predicted_views FROM st
WHERE channel_title NOT IN (SELECT channel_title FROM fa)
"""

PARTITIONED_VIDEOS_SINK = f"""
SELECT country, count(*) AS rows, CAST(sum(views) AS BIGINT) AS views_total
FROM ({CLEAN_VIDEOS}) GROUP BY country
"""

COMPUTE_METRICS = f"""
SELECT 'top_channels' AS table_name, count(*) AS row_count, CAST(sum(total_views) AS BIGINT) AS views_total
FROM ({TOP_CHANNELS})
UNION ALL
SELECT 'daily_views', count(*), CAST(sum(daily_views) AS BIGINT) FROM ({DAILY_VIEWS})
UNION ALL
SELECT 'category_engagement', count(*), CAST(sum(sum_views) AS BIGINT) FROM ({CATEGORY_ENGAGEMENT})
"""

# Unicode white space as Python's str.strip removes it: separators (\p{Z}),
# the ASCII controls \t \n \v \f \r, U+001C..U+001F and U+0085.
_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


REQUEST_NAMES = f"""
SELECT DISTINCT request_id, requested_at, refresh, {strip_sql('url_decode(arg)')} AS name
FROM api_requests WHERE endpoint = 'forecast' AND arg IS NOT NULL
"""

MISSING_FORECASTS = f"""
SELECT DISTINCT name AS channel_title FROM ({REQUEST_NAMES})
WHERE name NOT IN (SELECT channel_title FROM saved_forecasts)
"""

SERVE_FORECAST_REQUESTS = f"""
WITH fa AS ({FORECAST_ALL}),
st AS (SELECT channel_title, date, predicted_views FROM saved_forecasts),
flag AS (SELECT request_id, name,
                coalesce(refresh, false) OR name NOT IN (SELECT channel_title FROM st) AS compute
         FROM ({REQUEST_NAMES}))
SELECT flag.request_id, fa.channel_title, fa.date, fa.predicted_views
FROM flag JOIN fa ON fa.channel_title = flag.name WHERE flag.compute
UNION ALL
SELECT flag.request_id, st.channel_title, st.date, st.predicted_views
FROM flag JOIN st ON st.channel_title = flag.name WHERE NOT flag.compute
"""

SEARCH_LITERAL = f"""
WITH req AS (SELECT DISTINCT request_id, lower({strip_sql('arg')}) AS q
             FROM (SELECT DISTINCT * FROM api_requests) WHERE endpoint = 'search' AND arg IS NOT NULL),
titles AS (SELECT DISTINCT channel_title FROM ({DAILY_VIEWS}) WHERE channel_title IS NOT NULL),
hits AS (SELECT req.request_id, titles.channel_title,
                row_number() OVER (PARTITION BY req.request_id ORDER BY titles.channel_title) AS r
         FROM req JOIN titles ON q <> '' AND contains(lower(titles.channel_title), q))
SELECT request_id, channel_title FROM hits WHERE r <= 20
"""

HISTORY_EXACT = f"""
SELECT channel_title, strftime(date, '%Y-%m-%d') AS date, daily_views, daily_likes
FROM ({DAILY_VIEWS})
WHERE channel_title IS NOT NULL
  AND lower({strip_sql('channel_title')}) = lower({strip_sql("' velora KITCHEN '")})
"""

PATTERN_MATCH_TITLES = f"""
SELECT DISTINCT channel_title FROM ({DAILY_VIEWS})
WHERE channel_title IS NOT NULL AND regexp_matches(lower(channel_title), 'kitchen$')
"""

CHANNEL_HISTORY = f"""
WITH d AS ({DAILY_VIEWS}),
t AS (SELECT DISTINCT channel_title, lower({strip_sql('channel_title')}) AS k
      FROM d WHERE channel_title IS NOT NULL),
ex AS (SELECT channel_title FROM t WHERE k = 'kitchen'),
m AS (SELECT channel_title FROM ex
      UNION ALL
      SELECT channel_title FROM t WHERE NOT EXISTS (SELECT 1 FROM ex) AND regexp_matches(k, 'kitchen'))
SELECT channel_title, strftime(date, '%Y-%m-%d') AS date, daily_views, daily_likes
FROM d WHERE channel_title IN (SELECT channel_title FROM m)
"""

SEARCH_CHANNELS = f"""
SELECT channel_title FROM (SELECT DISTINCT channel_title FROM ({DAILY_VIEWS})
                           WHERE channel_title IS NOT NULL AND regexp_matches(lower(channel_title), 'news'))
ORDER BY channel_title LIMIT 20
"""

BY_QUERY = {
    "clean_videos": CLEAN_VIDEOS,
    "cast_counters": CAST_COUNTERS,
    "parse_publish_time": PUBLISH_TIME_VALUES,
    "engagement_rate": ENGAGEMENT_RATE,
    "cleaning_report": CLEANING_REPORT,
    "channel_totals": CHANNEL_TOTALS,
    "distinct_channels": DISTINCT_CHANNELS,
    "category_share": CATEGORY_SHARE,
    "category_ranking": CATEGORY_RANKING,
    "daily_feed": DAILY_FEED,
    "daily_totals": DAILY_TOTALS,
    "top_channels_by_country": TOP_CHANNELS_BY_COUNTRY,
    "category_engagement_by_country": CATEGORY_ENGAGEMENT_BY_COUNTRY,
    "video_trending_summary": VIDEO_TRENDING_SUMMARY,
    "channel_reach": CHANNEL_REACH,
    "channel_series": CHANNEL_SERIES,
    "eligible_series": ELIGIBLE_SERIES,
    "lag_feature": LAG_FEATURE,
    "training_pairs": TRAINING_PAIRS,
    "fit_models": FIT_MODELS,
    "latest_observation": LATEST_OBSERVATION,
    "predict_next": PREDICT_NEXT,
    "roll_forward": ROLL_FORWARD,
    "forecast_all": FORECAST_ALL,
    "forecast_long_horizon": FORECAST_LONG_HORIZON,
    "forecast_channel": FORECAST_CHANNEL,
    "channel_timeline": CHANNEL_TIMELINE,
    "saved_forecast_error": SAVED_FORECAST_ERROR,
    "serve_leaderboard_requests": SERVE_LEADERBOARD_REQUESTS,
    "forecast_backtest": FORECAST_BACKTEST,
    "count_labels": COUNT_LABELS,
    "percent_labels": PERCENT_LABELS,
    "leaderboard_report": LEADERBOARD_REPORT,
    "category_report": CATEGORY_REPORT,
    "forecast_store_save": FORECAST_STORE_SAVE,
    "parquet_roundtrip": CLEAN_VIDEOS,
    "missing_forecasts": MISSING_FORECASTS,
    "serve_forecast_requests": SERVE_FORECAST_REQUESTS,
    "search_literal": SEARCH_LITERAL,
    "history_exact": HISTORY_EXACT,
    "pattern_match_titles": PATTERN_MATCH_TITLES,
    "channel_history": CHANNEL_HISTORY,
    "search_channels": SEARCH_CHANNELS,
}
