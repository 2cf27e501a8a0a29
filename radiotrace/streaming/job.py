"""Base classes for checkpointed streaming jobs that run once or continuously."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from radiotrace.session import staging


class StreamingJob(ABC):
    """A job that applies each micro-batch to its output exactly once.

    Spark checkpoints to ``FOLDER/progress`` and replays any uncommitted batch, so ``update`` must
    be idempotent.
    """

    output_mode = "append"

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``update``."""
        return stream

    def resume(self) -> None:
        """Run startup work before each query starts, even if there is no new data."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current output."""

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self

    def follow(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every ``interval`` until the returned query is stopped."""
        return self._writer(stream).trigger(processingTime=interval).start()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self.resume()
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.update)
        )


class StatefulJob(StreamingJob):
    """A job whose ``prepare`` step uses Spark's state store and emits the changed rows."""

    def update(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits state as the batch is consumed, so fully materialise it once, even on replay.
        with staging(batch.sparkSession) as stage:
            self.apply(stage(batch), batch_id)

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the changes emitted by one micro-batch to the output."""
