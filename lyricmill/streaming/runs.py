"""Helpers for running streams with the `availableNow` trigger and deduplicating their rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import StoredTable


def run_available_now(writer: DataStreamWriter, output: Output, name: str) -> None:
    """Process all available input, checkpointing to `checkpoints/<name>`."""
    checkpoint = output / "checkpoints" / name
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_deduplicating_writer(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each distinct row to `write_batch` once, with its batch id.

    The streaming state holds all rows seen so far. `dropDuplicates` would send all duplicates of a
    row to one task, whereas an aggregation combines them before the shuffle. The aggregation tracks
    each row's first and last batch timestamps, and the row is new if they are equal.

    Args:
        table: the target of `write_batch`, used to check if a replayed batch is already committed.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    new_rows = (
        timestamped_df.groupBy(stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Force evaluation, because Spark saves a batch's state only as its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return new_rows.writeStream.outputMode("update").foreachBatch(process_batch)
