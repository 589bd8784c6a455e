"""Trigger settings for streaming queries."""

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

from playstrata.sources.files import join_path


@dataclass(frozen=True)
class TriggerSettings:
    """``files_per_batch`` caps the micro-batch size. An ``interval`` runs the query indefinitely."""

    files_per_batch: int | None = None
    interval: str | None = None

    def run(self, writer: DataStreamWriter, output: str) -> None:
        """Start a streaming query with its checkpoint under ``output`` and await termination."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=join_path(output, "checkpoint")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerSettings()
