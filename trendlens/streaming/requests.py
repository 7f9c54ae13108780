"""Answering API requests as they arrive in the request log.

The log is streamed; a request id logged twice is answered once (the
de-duplication state lives in the query checkpoint, so it holds across
batches and restarts).  Each micro-batch is answered with the same bulk
operators as the batch jobs and its answers are written as one partition
of the answers table, replaced as a whole if the batch is replayed, so a
restart never answers a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trendlens.plans import forecast_store, serving
from trendlens.plans.forecasting import serve_forecasts_in_order
from trendlens.session import materialize
from trendlens.streaming.sources import run_until_caught_up


def _deduplicated(request_stream: DataFrame, endpoint: str) -> DataFrame:
    return (request_stream.where((F.col("endpoint") == endpoint) & F.col("arg").isNotNull())
            .dropDuplicates(["request_id"]))


def _materialised(batch: DataFrame) -> DataFrame:
    """The micro-batch written once to the shared checkpoint folder.

    Answering reads a batch several times; re-running the batch's plan
    would re-run the stateful de-duplication, so it runs exactly once and
    every later read comes from the checkpointed rows.
    """
    return materialize(batch)


def _write_batch(answers: DataFrame, out_path: str, batch_id: int) -> None:
    # A batch without answers still leaves an empty table to read.
    answers.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")


def read_answers(spark, out_path: str) -> DataFrame:
    """All answers written so far (without the batch column)."""
    return spark.read.parquet(out_path).drop("batch_id")


def history_requests_stream(request_stream: DataFrame, daily: DataFrame,
                            out_path: str, checkpoint: str) -> None:
    """Answer history requests against a fixed daily series."""
    def answer(batch: DataFrame, batch_id: int) -> None:
        _write_batch(serving.answer_history(_materialised(batch), daily), out_path, batch_id)

    writer = _deduplicated(request_stream, "history").writeStream.foreachBatch(answer)
    run_until_caught_up(writer, checkpoint)


def search_requests_stream(request_stream: DataFrame, daily: DataFrame,
                           out_path: str, checkpoint: str, mode: str = "regex") -> None:
    """Answer channel searches against a fixed daily series."""
    def answer(batch: DataFrame, batch_id: int) -> None:
        _write_batch(serving.answer_search(_materialised(batch), daily, mode), out_path, batch_id)

    writer = _deduplicated(request_stream, "search").writeStream.foreachBatch(answer)
    run_until_caught_up(writer, checkpoint)


def forecast_requests_stream(request_stream: DataFrame, daily: DataFrame, store_path: str,
                             out_path: str, checkpoint: str) -> None:
    """Serve forecast requests in arrival order against the forecast store.

    A batch's answers are written before the store is updated; a replayed
    batch whose answers were already committed only re-applies the store
    update (recomputing a forecast gives the same rows), so its answers
    still reflect the store as it was before the batch.
    """
    def answer(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = _materialised(batch)
        done = _batch_written(spark, out_path, batch_id)
        answers, fresh = serve_forecasts_in_order(batch, daily, store_path)
        if not done:
            _write_batch(answers, out_path, batch_id)
        forecast_store.save_forecasts(spark, fresh, store_path)

    writer = _deduplicated(request_stream, "forecast").writeStream.foreachBatch(answer)
    run_until_caught_up(writer, checkpoint)


def _batch_written(spark, out_path: str, batch_id: int) -> bool:
    try:
        return bool(spark.read.parquet(out_path).where(F.col("batch_id") == batch_id).limit(1).collect())
    except AnalysisException:
        return False

