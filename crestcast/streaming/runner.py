"""Helpers for starting streaming queries that checkpoint alongside their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crestcast.sources.versioned import VersionedTable


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "1 minute"), or `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Call `handler` on each micro-batch of new or updated rows, with a tag stable across replays."""
    writer = df.writeStream.outputMode("update")
    batch_writer = writer.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"batch{batch_id}")
    )
    return start(batch_writer, output_dir, every)


def upsert_each_batch(
    df: DataFrame, table: VersionedTable, output_dir: str, every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table keyed by its grouping columns."""

    def upsert(batch_df: DataFrame, _: str) -> None:
        # A replay rewrites the same rows. Skipping it would leave Spark's state store uncommitted.
        table.commit(batch_df)

    return for_each_batch(df, upsert, output_dir, every)
