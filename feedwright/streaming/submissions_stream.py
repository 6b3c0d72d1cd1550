"""Survey submissions as a stream: ingest once, send feedback once.

Both jobs use ``foreachBatch`` with keyed, idempotent appends: a batch keeps
the earliest copy of each submission_id it holds and appends only ids the
target table does not have yet (left-anti join). A batch replayed after a
failure therefore adds nothing twice, and a re-delivery arriving days later
is dropped however late it is, without keeping unbounded streaming state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwright.operators.feedback import append_to_outbox
from feedwright.operators.survey import first_copies
from feedwright.session import path_exists


def append_new_submissions(spark: SparkSession, batch: DataFrame, store_path: str) -> None:
    """Append the first copy of each submission not stored yet."""
    firsts = first_copies(batch)
    if path_exists(spark, store_path):
        stored = spark.read.parquet(store_path).select("submission_id")
        firsts = firsts.join(stored, "submission_id", "left_anti")
    firsts.write.mode("append").parquet(store_path)


def stream_submissions(spark: SparkSession, submissions: DataFrame, store_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest a streaming DataFrame of submissions into ``store_path``, one
    row per submission_id (its first copy), re-deliveries dropped."""
    def process(batch: DataFrame, batch_id: int) -> None:
        append_new_submissions(spark, batch, store_path)

    writer = submissions.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_feedback_outbox(spark: SparkSession, submissions: DataFrame,
                           emails_for: Callable[[DataFrame], DataFrame], outbox_path: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the feedback job continuously: for each batch of received
    submissions, compose the due emails (``emails_for`` maps a batch of
    submissions to outbox rows) and append the ones not in the outbox."""
    def process(batch: DataFrame, batch_id: int) -> None:
        append_to_outbox(spark, emails_for(batch), outbox_path)

    writer = submissions.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
