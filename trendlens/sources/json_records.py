"""JSON records: one object per row, as the service returns them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_records(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of JSON-lines files; NULL members are written
    as ``null`` rather than omitted, dates as 'yyyy-MM-dd'."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd").json(path))
    return path


def export_and_read(sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Export each named source under ``root`` and read the records back as
    (source, record) text rows."""
    spark = next(iter(sources.values())).sparkSession
    parts = []
    for name, df in sources.items():
        path = export_records(df, f"{root.rstrip('/')}/{name}")
        parts.append(spark.read.text(path).select(F.lit(name).alias("source"),
                                                  F.col("value").alias("record")))
    return reduce(DataFrame.unionByName, parts)
