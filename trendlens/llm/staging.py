"""Intermediate results kept as tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from trendlens.session import work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table and read it back: later steps reuse it,
    and a lost executor costs a re-read instead of a recomputation."""
    path = work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(batches: Iterable, column: str = "text", limit: int = 16 << 20) -> Iterator[tuple]:
    """Each Arrow batch with its text column as a list of UTF-8 bytes, null
    read as empty.  Batches are cut where a part reaches ``limit`` bytes of
    text, so that a part holds no more than that and one text."""
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        ends = pc.cumulative_sum(pc.fill_null(pc.cast(pc.binary_length(batch.column(column)), pa.int64()), 0))
        parts = (ends.to_numpy(zero_copy_only=False) // limit) if len(batch) else ends
        start = 0
        while start < len(batch):
            end = int(parts.searchsorted(parts[start], side="right"))
            part = batch.slice(start, end - start)
            texts = part.column(column)
            kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
            yield part, [text or b"" for text in texts.cast(kind).to_pylist()]
            start = end
