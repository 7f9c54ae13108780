"""Theta join of search patterns against channel titles.

A pattern can match any title, so there is no join key.  The work is spread
over a grid instead: titles are hashed into ``T`` blocks and patterns into
``P`` blocks, each title block is sent to every pattern block and vice versa,
and every (title block, pattern block) cell is matched in one task.  A cell
holds at most about ``title_block`` titles and ``pattern_block`` patterns, so
no task sees all titles or all patterns, nothing passes through the driver,
and only matching pairs are emitted.

Matching uses Python's ``re`` (or plain substring search), compiled once per
pattern and cell; an invalid expression matches nothing.  With ``top_k`` a
cell emits only each pattern's first ``top_k`` matches in code-point order,
and the final per-pattern top-k reads at most ``top_k * T`` candidates.

Patterns of which every match must contain one of a few known texts (plain
text, anchored or optional parts, small character classes, alternatives) don't
go through the grid: each of these texts is equi-joined on its rarest character
3-gram to an n-gram index of the titles, and only those candidate pairs are
tested.  Both ways are exact.
"""

from __future__ import annotations

import math
import re
from re import _constants as ops, _parser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

from trendlens.session import materialize

TITLE_BLOCK = 4096
PATTERN_BLOCK = 256
GRAM = 3
MOST_TEXTS = 16     # alternatives that are looked up for one pattern


# An escaped character, a character class, or the sign for the end of the text.
_END_OR_QUOTED = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\$", re.DOTALL)


def compile_pattern(pattern: str):
    """A compiled expression, or None when ``pattern`` is not a valid one.
    ``$`` is the end of the text, also where that ends with a line break."""
    try:
        return re.compile(_END_OR_QUOTED.sub(lambda m: r"\Z" if m[0] == "$" else m[0], pattern))
    except (re.error, RecursionError, OverflowError, ValueError):
        return None


def required_texts(pattern: str | None, mode: str = "regex") -> list[str] | None:
    """Texts of which every match of ``pattern`` contains at least one, each as
    long as an n-gram; None when there are none or too many to tell."""
    if pattern is None:
        return None
    if mode == "literal":
        return [pattern] if len(pattern) >= GRAM else None
    compiled = compile_pattern(pattern)
    if compiled is None or compiled.flags & (re.IGNORECASE | re.VERBOSE):
        return None
    found = _required(_parser.parse(compiled.pattern))
    return sorted(found) if found and min(map(len, found)) >= GRAM else None


def _required(parsed) -> set[str]:
    """The best alternatives for a parsed expression; {""} when it requires
    nothing.  All of its parts must match, so any one part's will do."""
    parts, run = [], {""}       # `run`: what the text may be since the last unknown
    for kind, value in parsed:
        if kind is ops.LITERAL:
            run = {text + chr(value) for text in run}
            continue
        if kind is ops.AT:      # has no width
            continue
        if kind is ops.IN and all(k is ops.LITERAL for k, _ in value) and len(run) * len(value) <= MOST_TEXTS:
            run = {text + chr(letter) for text in run for _, letter in value}
            continue
        parts.append(run)
        run = {""}
        if kind is ops.SUBPATTERN and not value[1]:
            parts.append(_required(value[3]))
        elif kind is ops.BRANCH:
            parts.append(set().union(*map(_required, value[1])))
        elif kind in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0]:
            parts.append(_required(value[2]))
    return max((part for part in [*parts, run] if len(part) <= MOST_TEXTS), default={""},
               key=lambda part: (min(map(len, part)), -len(part)))


@F.pandas_udf(ArrayType(StringType()))
def _required_texts(patterns: pd.Series) -> pd.Series:
    return patterns.map(required_texts)


@F.pandas_udf(BooleanType())
def _regex_search(patterns: pd.Series, texts: pd.Series) -> pd.Series:
    cache: dict = {}
    out = []
    for p, t in zip(patterns, texts):
        if p not in cache:
            cache[p] = compile_pattern(p)
        rx = cache[p]
        out.append(rx is not None and t is not None and rx.search(t) is not None)
    return pd.Series(out, dtype=bool)


def _grams(text):
    """Distinct n-grams (by code point) of a text column."""
    n = F.length(text)
    starts = F.sequence(F.lit(1), F.greatest(n - (GRAM - 1), F.lit(1)))
    return F.array_distinct(F.filter(F.transform(starts, lambda i: F.substring(text, i, GRAM)),
                                     lambda g: F.length(g) == GRAM))


def _index_join(pats: DataFrame, texts: DataFrame, mode: str, top_k: int | None) -> DataFrame:
    """Exact matches for patterns with required texts (column ``_required``):
    each text is joined, on its rarest n-gram, to the titles containing that
    n-gram, and only those candidates are tested.  A text with an n-gram no
    title has leads to none."""
    index = texts.select("channel_title", "_text", F.explode(_grams(F.col("_text"))).alias("_gram"))
    freq = index.groupBy("_gram").agg(F.count(F.lit(1)).alias("_freq"))
    wanted = pats.select("pattern", F.explode("_required").alias("_part")).select(
        "pattern", "_part", F.explode(_grams(F.col("_part"))).alias("_gram"))
    chosen = (wanted.join(freq, "_gram", "left")
              .groupBy("pattern", "_part")
              .agg(F.min_by("_gram", "_freq").alias("_gram"),
                   F.count_if(F.col("_freq").isNull()).alias("_missing"))
              .where(F.col("_missing") == 0).select("pattern", "_gram").distinct())
    # A title that holds several of a pattern's texts is one candidate.
    candidates = chosen.join(index, "_gram").select("pattern", "channel_title", "_text").distinct()
    if mode == "literal":
        hit = F.col("_text").contains(F.col("pattern"))
    else:
        hit = _regex_search(F.col("pattern"), F.col("_text"))
    found = candidates.where(hit).select("pattern", "channel_title")
    if top_k is None:
        return found
    w = Window.partitionBy("pattern").orderBy("channel_title")
    return (found.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_k)
            .select("pattern", "channel_title"))


@F.pandas_udf(BooleanType())
def is_valid_pattern(patterns: pd.Series) -> pd.Series:
    """Whether each text is a valid regular expression."""
    return patterns.map(lambda p: p is not None and compile_pattern(p) is not None)


def _cell_matcher(mode: str, top_k: int | None):
    def match_cell(titles: pd.DataFrame, patterns: pd.DataFrame) -> pd.DataFrame:
        if titles.empty or patterns.empty:
            return pd.DataFrame(columns=["pattern", "channel_title"])
        texts = titles["_text"].tolist()
        names = titles["channel_title"].tolist()
        order = sorted(range(len(names)), key=names.__getitem__) if top_k else range(len(names))
        out_pattern, out_title = [], []
        for pattern in patterns["pattern"].tolist():
            if mode == "regex":
                rx = compile_pattern(pattern)
                if rx is None:
                    continue
                hit = rx.search
            else:
                def hit(text, needle=pattern):
                    return needle in text
            found = 0
            for i in order:
                if hit(texts[i]):
                    out_pattern.append(pattern)
                    out_title.append(names[i])
                    found += 1
                    if top_k and found >= top_k:
                        break
        if not out_pattern:
            # An empty frame without list-typed columns converts cleanly to Arrow.
            return pd.DataFrame(columns=["pattern", "channel_title"])
        return pd.DataFrame({"pattern": out_pattern, "channel_title": out_title})
    return match_cell


def pattern_join(patterns: DataFrame, titles: DataFrame, mode: str = "regex",
                 top_k: int | None = None) -> DataFrame:
    """Pairs (pattern, channel_title) where ``_text`` of the title contains a
    match of ``pattern`` (a regular expression, or plain text when
    ``mode='literal'``).

    ``patterns`` has a ``pattern`` column; ``titles`` has ``channel_title``
    and ``_text`` (the text searched).  Both are de-duplicated here.  With
    ``top_k``, only each pattern's first ``top_k`` titles in code-point order
    of ``channel_title`` are returned.
    """
    if mode not in ("regex", "literal"):
        raise ValueError("mode is 'regex' or 'literal'")
    # Both inputs are materialised once (reliable checkpoints in the shared
    # folder): they are counted to size the grid and then read again by it.
    pats = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    texts = materialize(titles.select("channel_title", "_text").distinct())
    required = (F.when(F.length("pattern") >= GRAM, F.array("pattern")) if mode == "literal"
                else _required_texts(F.col("pattern")))
    split = materialize(pats.withColumn("_required", required))
    by_index = _index_join(split.where(F.col("_required").isNotNull()), texts, mode, top_k)
    rest = split.where(F.col("_required").isNull()).select("pattern")
    return by_index.unionByName(_grid(rest, texts, mode, top_k))


def _grid(pats: DataFrame, texts: DataFrame, mode: str, top_k: int | None) -> DataFrame:
    """Match every pattern against every title, one grid cell per task."""
    t_blocks = max(1, math.ceil(texts.count() / TITLE_BLOCK))
    p_blocks = max(1, math.ceil(pats.count() / PATTERN_BLOCK))
    # Cell ids are INT on both sides: the two sides are hash-partitioned
    # independently and must hash equal cells alike.
    title_cells = (texts.withColumn("_t", F.pmod(F.xxhash64("_text"), F.lit(t_blocks)).cast("int"))
                   .withColumn("_p", F.explode(F.sequence(F.lit(0), F.lit(p_blocks - 1)).cast("array<int>"))))
    pattern_cells = (pats.withColumn("_p", F.pmod(F.xxhash64("pattern"), F.lit(p_blocks)).cast("int"))
                     .withColumn("_t", F.explode(F.sequence(F.lit(0), F.lit(t_blocks - 1)).cast("array<int>"))))
    matched = (title_cells.groupBy("_t", "_p")
               .cogroup(pattern_cells.groupBy("_t", "_p"))
               .applyInPandas(_cell_matcher(mode, top_k), "pattern string, channel_title string"))
    if top_k is None or t_blocks == 1:
        return matched
    # Each title block already kept its first top_k per pattern; merge them.
    w = Window.partitionBy("pattern").orderBy("channel_title")
    return (matched.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_k)
            .select("pattern", "channel_title"))
