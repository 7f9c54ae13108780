"""The forecast store: one Parquet table of stored forecasts for all channels.

Channel titles are kept as a column, never in a path, so any title (slashes,
dots, quotes) is stored and found intact.  Saving forecasts appends them; a
channel's newest save counts, and other channels' rows are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, StringType, StructField, StructType,
                               TimestampType)
from pyspark.sql.utils import AnalysisException

from trendlens.sources import keyed_store

ROW_SCHEMA = StructType([
    StructField("channel_title", StringType()), StructField("date", DateType()),
    StructField("predicted_views", DoubleType()), StructField("computed_at", TimestampType())])
KEY = ["channel_title"]


def _rows(rows: DataFrame) -> DataFrame:
    if "computed_at" not in rows.columns:
        rows = rows.withColumn("computed_at", F.current_timestamp())
    return rows.where(F.col("channel_title").isNotNull()).select(
        *[F.col(f.name).cast(f.dataType) for f in ROW_SCHEMA.fields])


def create_store(rows: DataFrame, path: str) -> str:
    """Write a new store at ``path`` holding ``rows`` (repeats kept)."""
    return keyed_store.create(_rows(rows), path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows: channel_title, date, predicted_views, computed_at.
    A store never written reads as empty."""
    try:
        return keyed_store.read(spark, path, ROW_SCHEMA, KEY)
    except AnalysisException:
        return spark.createDataFrame([], ROW_SCHEMA)


def save_forecasts(spark: SparkSession, new_rows: DataFrame, path: str) -> None:
    """Replace the stored rows of every channel in ``new_rows`` by its new
    rows; all other channels keep their stored rows, repeats included."""
    keyed_store.replace_keys(_rows(new_rows), path)
