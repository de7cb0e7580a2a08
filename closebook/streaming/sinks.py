"""Shared helpers for streaming sinks.

Each stream is returned as an unstarted writer, so the caller chooses the trigger. Spark can replay
the last micro-batch after a restart, so every batch handler in this package is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closebook.plans.warehouse import Warehouse


def batch_writer(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a checkpointed writer that passes each batch's changed rows and ID to `handler`."""
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .foreachBatch(handler)
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` column. Partitioning by it lets a replayed batch overwrite its own rows."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
