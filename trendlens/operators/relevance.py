"""Finding channels by mistyped names and by relevance to a query.

Both work on the channel directory (``channel_key``, ``channel_title``,
``total_views``), one row per real channel, and neither compares all names with
all channels: rows meet only where they share a piece of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import materialize

WORDS = r"[\p{L}\p{M}\p{Nd}]+"
ERRORS = 2          # typing errors that a suggestion may correct
COMMON = 200        # a word that matches more channels is common
MOST_COMMON = 5     # common words of a query that are taken in sets; it looks up all matches of the others


def _cut(length: Column, part: int) -> Column:
    """Where the given part (from 0) of a text of this length starts, from 0."""
    return F.floor(length * part / (ERRORS + 1)).cast("int")


def suggest_channels(names: DataFrame, directory: DataFrame) -> DataFrame:
    """(name, channel_key, channel_title, distance) for every distinct ``name``
    and each channel that 1 to ERRORS inserted, deleted or replaced characters
    turn it into.  Blank names, and names that a channel bears, have none.

    A key is cut into one part more than there may be errors, so one part at
    least stands unchanged in the name, shifted by no more than the errors.
    Names and keys are joined on such parts, and then compared as a whole.
    """
    channels = directory.where("channel_key <> ''").select("channel_key", "channel_title")
    unknown = names.select("name").where("name <> ''").distinct().join(
        channels.select(F.col("channel_key").alias("name")), "name", "left_anti")
    size = F.length("channel_key")
    parts = channels.select("channel_key", "channel_title", size.alias("size"), F.explode(F.array(*(
        F.struct(F.lit(part).alias("part"), F.substring(
            F.col("channel_key"), _cut(size, part) + 1, _cut(size, part + 1) - _cut(size, part)).alias("text"))
        for part in range(ERRORS + 1)))).alias("of")).select("channel_key", "channel_title", "size", "of.*")
    own, sizes = F.length("name"), F.explode(F.sequence(F.greatest(F.length("name") - ERRORS, F.lit(1)),
                                                        F.length("name") + ERRORS)).alias("size")
    shifts = F.array(*(F.struct(F.lit(part).alias("part"), (_cut(F.col("size"), part) + shift).alias("at"),
                                (_cut(F.col("size"), part + 1) - _cut(F.col("size"), part)).alias("length"))
                       for part in range(ERRORS + 1) for shift in range(-ERRORS, ERRORS + 1)))
    probes = unknown.select("name", sizes).select("name", "size", F.inline(shifts)).where(
        (F.col("at") >= 0) & (F.col("at") + F.col("length") <= own)).select(
        "name", "size", "part", F.substring(F.col("name"), F.col("at") + 1, F.col("length")).alias("text")).distinct()
    distance = F.levenshtein("name", "channel_key", ERRORS)
    return probes.join(parts, ["size", "part", "text"]).select(
        "name", "channel_key", "channel_title", distance.alias("distance")).where("distance >= 1").distinct()


def _words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORDS), 0))


def _matches(word: Column) -> Column:
    """Whether one of the channel's words (``names``) starts with ``word``."""
    return F.exists("names", lambda name: name.startswith(word))


def _candidates(queries: DataFrame, directory: DataFrame, limit: int) -> DataFrame:
    """(q, words, names, channel_key, channel_title, total_views): for each
    ``q`` the channels that may be among its ``limit`` best, some repeated.

    Channels that only common words match are not paired with every query.  Of
    those that a set of words matches, the ones with fewer views than ``limit``
    others come after these in any query with the set.  So the best of each set
    are found once, and serve all queries.
    """
    wanted = queries.select("q").distinct().select("q", F.explode(_words("q")).alias("word"))
    channels = directory.select("channel_key", "channel_title", "total_views", _words("channel_key").alias("names"))
    starts = F.flatten(F.transform("names", lambda name: F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda size: F.substring(name, F.lit(1), size))))
    found = materialize(channels.select("*", F.explode(F.array_distinct(starts)).alias("word")).join(
        wanted.select("word").distinct(), "word", "left_semi"))
    weight = F.log(1 + F.lit(channels.count()) / F.col("matches"))
    weights = found.groupBy("word").agg(F.count("*").alias("matches")).withColumn("weight", weight)
    # Each query's words, the most common first.
    asked = wanted.join(weights, "word").groupBy("q").agg(
        F.sort_array(F.collect_list(F.struct("matches", "word", "weight")), asc=False).alias("words"))
    common = F.slice(F.filter("words", lambda word: word["matches"] > COMMON), 1, MOST_COMMON)
    asked = materialize(asked.withColumn("common", F.transform(common, lambda word: word["word"])))
    picks = F.sequence(F.lit(1), (F.pow(F.lit(2), F.size("common")) - 1).cast("int"))
    sets = asked.where(F.size("common") > 0).select("q", "words", F.explode(F.transform(
        picks, lambda pick: F.filter("common", lambda _, place: F.getbit(pick, place) == 1))).alias("set"))
    by_views = Window.partitionBy("set").orderBy(F.desc_nulls_last("total_views"), "channel_key")
    best = sets.select("set").distinct().withColumn("word", F.element_at("set", -1)).join(found, "word").where(
        F.forall("set", _matches)).withColumn("place", F.row_number().over(by_views)).where(F.col("place") <= limit)
    others = asked.select("q", "words", F.explode(F.array_except("words.word", "common")).alias("word"))
    shown = ["q", "words", "names", "channel_key", "channel_title", "total_views"]
    return sets.join(best, "set").select(shown).union(others.join(found, "word").select(shown))


def ranked_search(queries: DataFrame, directory: DataFrame, limit: int = 20) -> DataFrame:
    """For each distinct ``q``, its ``limit`` most relevant channels: (q, rank,
    channel_title, score).

    A word of the query matches channels that have a word starting with it, and
    weighs ln(1 + channels / matches).  A channel's score is the weight of the
    words that match it, to 6 decimals; ties go to more views (none last), then
    to the lower key.  Queries and words of ``q`` are in lower case.
    """
    score = F.aggregate(F.filter("words", lambda word: _matches(word["word"])), F.lit(0.0),
                        lambda total, word: total + word["weight"])
    scored = _candidates(queries, directory, limit).select(
        "q", "channel_key", "channel_title", "total_views", F.round(score, 6).alias("score")).distinct()
    order = Window.partitionBy("q").orderBy(F.desc("score"), F.desc_nulls_last("total_views"), "channel_key")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select(
        "q", "rank", "channel_title", "score")
