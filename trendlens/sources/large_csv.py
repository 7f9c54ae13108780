"""Reading a CSV export that is larger than any worker's memory.

Spark reads the file as lines, in blocks of byte ranges spread over all tasks.
A line break ends a record only outside quotes, and whether a block begins
inside quotes depends on every quote before it.  So a first pass counts the
quotes of each block; their running parity tells a second pass where each
block's records begin.  What a block holds of records that cross its borders is
joined afterwards, a few lines for each border.

Fields follow RFC 4180: commas separate them, a quoted field may hold commas,
doubled quotes and line breaks (kept as they are), a backslash is an ordinary
character, LF or CR LF ends a record, blank lines are no records, and an empty
unquoted field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.session import work_dir
from trendlens.sources.csv_exports import exact_value, split_fields

# A record, or the part of one that a block holds: where `crosses` is set, the
# record has other parts, and `ends` tells whether this one is the last.
PARTS = "file int, start bigint, place bigint, crosses boolean, ends boolean, text string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with the file and the byte range it was read from."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))


def _blocks(lines: DataFrame) -> DataFrame:
    """(path, start, file, inside): each block, the number of its file, and
    whether it begins inside quotes.  There is one row for each byte range."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counted = lines.groupBy("path", "start").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return counted.select("path", "start", F.dense_rank().over(Window.orderBy("path")).alias("file"),
                          (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).alias("inside"))


def _parts(batches):
    """Lines, block after block, to records and parts of records."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def one(lines):
        """An array with a single text, made of all these lines."""
        lines = pa.concat_arrays(lines)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")

    def rows(texts, crosses, ends):
        nonlocal place
        count, place = len(texts), place + len(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(count, block[0], dtype=np.int32)), pa.array(np.full(count, block[1])),
             pa.array(np.arange(place - count, place)), pa.array(np.full(count, crosses)),
             pa.array(np.full(count, ends)), texts.cast(pa.string())],
            names=["file", "start", "place", "crosses", "ends", "text"])

    # `odd`: inside quotes; `joins`: the current record began in an earlier
    # block; `waiting`: its lines so far.
    block, place, odd, joins, waiting = None, 0, 0, False, []
    for batch in batches:
        file, start = (batch.column(name).to_numpy() for name in ("file", "start"))
        cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if low == high:
                continue
            if block != (file[low], start[low]):
                if waiting:
                    yield rows(one(waiting), True, False)
                block, place, waiting = (file[low], start[low]), 0, []
                odd = joins = batch.column("inside")[low].as_py()
            lines = batch.column("value").slice(low, high - low)
            after = (odd + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
            odd, ends, done = int(after[-1]), np.flatnonzero(after == 0) + 1, 0
            if len(ends) and (waiting or joins):
                done = int(ends[0])
                yield rows(one([*waiting, lines.slice(0, done)]), joins, True)
                joins, waiting = False, []
            if len(ends) and ends[-1] > done:
                bounds = pa.array(np.unique([done, *ends]).astype(np.int32))
                yield rows(pc.binary_join(pa.ListArray.from_arrays(bounds, lines), "\n"), False, True)
                done = int(ends[-1])
            if done < len(lines):
                waiting.append(lines.slice(done))
    if waiting:
        yield rows(one(waiting), True, False)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(start, place, text) of every record; the first of a file has 0 and 0."""
    lines = _lines(spark, path)
    found = lines.join(F.broadcast(_blocks(lines)), ["path", "start"]).select("value", "file", "start", "inside")
    # Stored once, so that the parts at the borders are found without reading the file again.
    stored = work_dir(spark, "records")
    found.mapInArrow(_parts, PARTS).write.option("compression", "zstd").parquet(stored)
    parts = spark.read.schema(PARTS).parquet(stored)
    # The parts of a record follow one another; a record starts where the one before has ended.
    order = Window.partitionBy("file").orderBy("start", "place")
    ended = F.sum(F.col("ends").cast("int")).over(order) - F.col("ends").cast("int")
    crossing = parts.where("crosses").withColumn("record", ended).groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("start", "place", "text"))).alias("parts")).withColumn(
        "first", F.col("parts")[0])
    return parts.where("not crosses").select("start", "place", "text").union(
        crossing.select("first.start", "first.place", F.array_join("parts.text", "\n")))


def _first_line(line: Column) -> Column:
    return F.regexp_replace(line, "^\\uFEFF|\r\\z", "")


def read_large_export(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path`` (one file, or several with the same header),
    a text column for each name in the header, repeats kept.

    A file with another header stops the job, as its values would go to the
    wrong columns.  The last record of a file that ends inside quotes goes as
    far as the file does.
    """
    top = spark.read.option("lineSep", "\n").text(path).limit(1).select(_first_line(F.col("value")).alias("line"))
    top = top.select("line", F.transform(split_fields(F.col("line")), exact_value).alias("names")).first()
    if top is None:
        raise ValueError(f"{path} has no header")
    is_header = F.when((F.col("start") == 0) & (F.col("place") == 0), F.when(
        _first_line(F.col("text")) == top["line"], True).otherwise(
        F.raise_error(F.lit("a file has another header than the first one")).cast("boolean"))).otherwise(False)
    text = F.regexp_replace("text", "\r\\z", "")
    fields = _records(spark, path).where(~is_header).where(text != "").select(split_fields(text).alias("fields"))
    return fields.select(*(exact_value(F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(top["names"])))
