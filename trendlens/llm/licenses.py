"""Licence scans by the digest of a text's canonical form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.license_texts import known_texts

# Lines that start with a copyright notice.  Licences have lines that start
# with "copyright license" or "(c) You must", which are none.
NOTICE_LINE = (
    r"^\W*(?:(?i:copyright)\s*(?:[:<\[{©]|(?i:\(c\)|by\b|\d{4}|yyyy))"
    r"|Copyright\s+(?!(?i:licen[cs]e|holder|owner|notice|law|act\b|interest))\p{Lu}"
    r"|©|(?i:\(c\))(?=.*\b(?:19|20)\d\d\b)|(?i:all rights reserved)\W*$)")
# Where a statement may begin behind the names in such a line.
STATEMENT = (r"[.;|]\s+|\s[-–—]\s"
             r"|(?=\b(?i:all rights reserved|(?:licen[cs]ed|released|distributed) under|spdx-license-identifier))")
NAME_PARTS = 5      # "Copyright 2020 J. R. R. Nobody Inc. and others" has five
# Spellings that make no difference, and the one that stands for them.
SPELLINGS = {
    "licence": "license", "acknowledgement": "acknowledgment", "copyright owner": "copyright holder",
    "non commercial": "noncommercial", "non infringement": "noninfringement", "merchantibility": "merchantability",
    "sub license": "sublicense", "https ": "http ",
}


def _words(text: Column) -> Column:
    """Lower case, words only."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _spelled(words: Column) -> Column:
    """One spelling for those that make no difference."""
    return reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS.items(), words)


def _statements(line: Column) -> Column:
    """What a line that starts with a copyright notice may state behind it:
    each of its parts, and all that follows the names."""
    parts = F.split(line, STATEMENT)
    rests = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(NAME_PARTS + 1))),
                        lambda start: F.array_join(F.slice(parts, start, F.size(parts)), " "))
    return F.array_distinct(F.transform(F.concat(parts, rests), _words))


def _digests(texts: DataFrame, *keep: str) -> DataFrame:
    """``keep``, digest and whole: a row for each line that has words, for
    each statement behind a copyright notice, and for the whole text, its
    lines joined without copyright notices, if it has several."""
    lines = F.split("text", r"\r\n|\r|\n")
    plain = F.filter(F.transform(F.filter(lines, lambda line: ~line.rlike(NOTICE_LINE)), _words), lambda w: w != "")
    behind = F.flatten(F.transform(F.filter(lines, lambda line: line.rlike(NOTICE_LINE)), _statements))

    def parts(words: Column, whole: Column) -> Column:
        return F.transform(words, lambda w: F.struct(_spelled(w).alias("words"), whole.alias("whole")))

    joined = F.when(F.size("plain") > 1, F.array(F.array_join("plain", " "))).otherwise(F.array().cast("array<string>"))
    return texts.where("text is not null").select(*keep, plain.alias("plain"), behind.alias("behind")).select(
        *keep, F.explode(F.concat(
            parts(F.col("plain"), F.size("plain") == 1),
            parts(F.filter("behind", lambda w: w != ""), F.size("plain") == 0),
            parts(joined, F.lit(True)))).alias("part")
    ).select(*keep, F.sha2("part.words", 256).alias("digest"), "part.whole")


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the licences and notices that come with the library."""
    return spark.createDataFrame(known_texts(), "license_id string, text string")


def scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences that ``docs`` (doc_id, text) state.

    A licence is found where a whole text or a whole line of it equals a
    whole text of ``known`` (license_id, text) but for case, punctuation, line
    breaks, copyright lines and equivalent spellings, or where it follows the
    copyright notice in a line.  Returns a row for each
    document and licence found: doc_id, license_id, mentions, whole_text (the
    document is nothing but the licence).  Null, empty and blank texts have
    none; rows with one doc_id count as one document.

    The digests of ``known`` are few and fixed by the caller, so Spark
    broadcasts them by their size; texts stay where they are read.
    """
    wanted = _digests(known or known_licenses(docs.sparkSession), "license_id").where("whole").select(
        "license_id", "digest").distinct()
    found = _digests(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), "doc_id")
    return found.join(wanted, "digest").groupBy("doc_id", "license_id").agg(
        F.count("*").alias("mentions"), F.max("whole").alias("whole_text"))
