"""Base class for streaming jobs, handling checkpoints, triggers and micro-batch labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamingJob:
    """A job that stores its checkpoint and tables in ``folder``, which must be on shared storage.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped. Without one it
    processes all available data and then terminates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start_batches(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch(batch_df, label)`` per micro-batch; retries reuse the same label."""

        def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, f"batch_{batch_id}")

        return (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_with_label)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**self._trigger)
            .start()
        )
