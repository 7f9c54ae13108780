"""Looking channels up by typed name, by pattern, or by search query.

Channel titles have three identities: the exact text (grouping, forecasts),
the trimmed lower-cased key (history lookups) and the lower-cased untrimmed
text (search).  Matching is done once per distinct name against the distinct
titles of the daily series and joined back, so a name asked a thousand times
is matched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import name_key, strip_space
from trendlens.operators.pattern_join import is_valid_pattern, pattern_join

SEARCH_LIMIT = 20


def title_keys(daily: DataFrame) -> DataFrame:
    """Distinct non-NULL titles with their trimmed lower-cased key."""
    return (daily.where(F.col("channel_title").isNotNull()).select("channel_title").distinct()
            .withColumn("title_key", name_key("channel_title")))


def match_exact(daily: DataFrame, name: str) -> DataFrame:
    """Daily rows whose trimmed lower-cased title equals the typed ``name``
    trimmed and lower-cased; NULL titles never match."""
    key = name_key(F.lit(name))
    return daily.where(F.col("channel_title").isNotNull() & (name_key("channel_title") == key))


def history_rows(rows: DataFrame) -> DataFrame:
    """Daily rows as history answers carry them: the date as text."""
    return rows.select("channel_title", F.date_format("date", "yyyy-MM-dd").alias("date"),
                       "daily_views", "daily_likes")


def history_exact(daily: DataFrame, name: str) -> DataFrame:
    """History of a typed name: matched rows by date ascending, NULL last."""
    rows = match_exact(daily, name).orderBy(F.col("date").asc_nulls_last(),
                                           F.col("channel_title").asc_nulls_first())
    return history_rows(rows)


def pattern_match_titles(daily: DataFrame, pattern: str) -> DataFrame:
    """Distinct titles whose lower-cased, untrimmed text contains a match of
    the regular expression ``pattern``."""
    titles = (daily.where(F.col("channel_title").isNotNull()).select("channel_title").distinct()
              .withColumn("_text", F.lower("channel_title")))
    pats = daily.sparkSession.range(1).select(F.lit(pattern).alias("pattern"))
    return pattern_join(pats, titles, "regex").select("channel_title")


def resolve_channels(keys: DataFrame, daily: DataFrame) -> DataFrame:
    """Resolve each distinct ``query`` key to titles: exact key matches if any,
    otherwise titles whose key contains a match of the query as a regular
    expression.  Only queries without an exact match are tried as patterns,
    so a title that is not a valid expression still resolves exactly.

    Returns (query, channel_title, how) with how 'exact' or 'pattern'.
    """
    queries = keys.select("query").where(F.col("query").isNotNull()).distinct()
    titles = title_keys(daily)
    exact = (queries.join(titles, queries["query"] == titles["title_key"])
             .select("query", "channel_title", F.lit("exact").alias("how")))
    unmatched = queries.join(exact.select("query"), "query", "left_anti")
    by_pattern = (pattern_join(unmatched.withColumnRenamed("query", "pattern"),
                               titles.withColumnRenamed("title_key", "_text"), "regex")
                  .select(F.col("pattern").alias("query"), "channel_title",
                          F.lit("pattern").alias("how")))
    return exact.unionByName(by_pattern)


def resolution_outcomes(keys: DataFrame, daily: DataFrame) -> DataFrame:
    """Per distinct query: how it resolved ('exact', 'pattern', 'invalid' or
    'none') and how many distinct titles it resolved to."""
    queries = keys.select("query").where(F.col("query").isNotNull()).distinct()
    resolved = resolve_channels(queries, daily).groupBy("query").agg(
        F.first("how").alias("_how"), F.countDistinct("channel_title").alias("channels"))
    valid = queries.withColumn("_valid", is_valid_pattern("query"))
    outcome = (F.when(F.col("_how").isNotNull(), F.col("_how"))
               .when(~F.col("_valid"), F.lit("invalid")).otherwise(F.lit("none")))
    return (valid.join(resolved, "query", "left")
            .select("query", outcome.alias("outcome"),
                    F.coalesce("channels", F.lit(0)).cast("bigint").alias("channels")))


def search_titles(queries: DataFrame, daily: DataFrame, mode: str = "regex",
                  limit: int = SEARCH_LIMIT) -> DataFrame:
    """For each distinct ``q``, the first ``limit`` distinct titles (code-point
    order) whose lower-cased untrimmed text contains ``q`` (a regular
    expression, or plain text with ``mode='literal'``).  Blank queries give
    nothing."""
    qs = queries.select(F.col("q").alias("pattern")).where(
        F.col("pattern").isNotNull() & (F.col("pattern") != ""))
    titles = (daily.where(F.col("channel_title").isNotNull()).select("channel_title").distinct()
              .withColumn("_text", F.lower("channel_title")))
    found = pattern_join(qs, titles, mode, top_k=limit)
    return found.select(F.col("pattern").alias("q"), "channel_title")


def search_key(arg):
    """A search query as typed: trimmed of Unicode space, lower-cased."""
    return F.lower(strip_space(arg))


def channel_history(daily: DataFrame, name: str) -> DataFrame:
    """History of one typed name: the daily rows of the titles it resolves
    to (exact key matches, else pattern matches, else nothing), date as
    text, by date ascending with NULL last.  Several matching titles
    interleave without being merged."""
    spark = daily.sparkSession
    key = spark.range(1).select(name_key(F.lit(name)).alias("query"))
    titles = resolve_channels(key, daily).select("channel_title")
    rows = daily.join(titles, "channel_title", "left_semi").orderBy(
        F.col("date").asc_nulls_last(), F.col("channel_title").asc_nulls_first())
    return history_rows(rows)


def search_channels(daily: DataFrame, q: str, limit: int = SEARCH_LIMIT,
                    regex: bool = True) -> DataFrame:
    """Up to ``limit`` distinct titles (code-point order) whose lower-cased
    text contains the trimmed, lower-cased query; a blank query gives none."""
    spark = daily.sparkSession
    query = spark.range(1).select(search_key(F.lit(q)).alias("q"))
    found = search_titles(query, daily, "regex" if regex else "literal", limit)
    return found.select("channel_title").orderBy("channel_title")
