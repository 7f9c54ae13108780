"""Parquet tables: the given input tables and the tables jobs store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Storage partitions cannot tell empty text from NULL; this column does.
EMPTY_COUNTRY = "_empty_country"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load a stored table; a table never written fails with PATH_NOT_FOUND."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Store ``df`` as table ``name``, replacing the whole earlier table."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_videos(videos: DataFrame, path: str) -> str:
    """Store video rows, one storage partition per ``country`` value.

    All earlier partitions are replaced, including those the new rows lack
    (static overwrite).  Without a ``country`` column the table is written
    unpartitioned.  Rows are not shuffled by market first: a market holding a
    large share of the rows would otherwise land in a single task.
    """
    partitioned = "country" in videos.columns
    writer = mark_empty_country(videos).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy("country") if partitioned else writer).parquet(path)
    return path


def mark_empty_country(videos: DataFrame) -> DataFrame:
    """Note where ``country`` is empty text, before it becomes a storage partition."""
    if "country" not in videos.columns:
        return videos
    return videos.withColumn(EMPTY_COUNTRY, F.when(F.col("country") == "", True))
