"""A Parquet table whose rows are replaced by key.

Every save is appended as a storage partition of its own (``save``), and the
rows of a key are those of the newest save that has the key.  No save touches
what earlier ones wrote: an interrupted save leaves every other key as it was,
and its retry brings the same rows again.  Writes cost as much as the rows
saved, whatever the table holds.  One writer at a time is assumed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

FIRST = -1      # the save that creates a store; later ones count from 0


def _saves(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField("save", LongType())])).parquet(path)


def create(rows: DataFrame, path: str) -> str:
    """Write a new store at ``path`` holding ``rows`` (repeats kept)."""
    rows.withColumn("save", F.lit(FIRST).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("save").parquet(path)
    return path


def read(spark: SparkSession, path: str, schema: StructType, keys: list[str], before: int | None = None,
         only: DataFrame | None = None) -> DataFrame:
    """All stored rows: of each key, those of its newest save.

    ``before`` leaves out that save and later ones.  ``only`` keeps the keys
    that it has, as far as it has their columns; all other rows are dropped
    before the newest saves are looked for.
    """
    rows = _saves(spark, path, schema)
    if before is not None:
        rows = rows.where(F.col("save") < before)
    if only is not None:
        shared = [key for key in keys if key in only.columns]
        wanted = only.select(*(F.col(key).alias(f"_{key}") for key in shared)).distinct()
        rows = rows.join(wanted, reduce(and_, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in shared)), "left_semi")
    newest = F.max("save").over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col("save") == F.col("_newest")).select(*schema.names)


def replace_keys(new_rows: DataFrame, path: str, save: int | None = None) -> None:
    """Make the stored rows of every key in ``new_rows`` exactly its rows in
    ``new_rows``; rows of all other keys stay as stored, repeats included.

    ``save`` numbers the save, so that a repeated stream batch replaces its own
    first attempt; by default it is the next free number.
    """
    if save is None:
        try:
            last = _saves(new_rows.sparkSession, path, new_rows.schema).agg(F.max("save")).first()[0]
        except AnalysisException:   # nothing stored yet
            last = None
        save = FIRST + 1 if last is None else last + 1
    new_rows.write.mode("overwrite").parquet(f"{path}/save={save}")


def compact(spark: SparkSession, path: str, new_path: str, schema: StructType, keys: list[str]) -> str:
    """Write a new store that holds only the current rows of the one at ``path``."""
    return create(read(spark, path, schema, keys), new_path)
