"""Base classes for streaming jobs, which keep their checkpoint, lease and output in one directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from dealtrail.sources.keyed_table import UpsertTable
from dealtrail.sources.lease import exclusive_run
from dealtrail.sources.paths import SharedPath


class StreamingTable(ABC):
    """A table maintained by a streaming query.

    Results are independent of arrival order, micro-batch boundaries and restarts.
    """

    # Columns to select from the input stream.
    reads: tuple[str, ...] = ("*",)

    def __init__(self, job_dir: SharedPath):
        self.folder = job_dir

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as the last batch is retried after a crash."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest micro-batch."""

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Resume from the checkpoint, process all available data and stop.

        If `every` is set, e.g. to `"1 minute"`, keep running with that trigger interval instead.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream.select(*self.reads))
            .writeStream.foreachBatch(self.store)
            .outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .trigger(**trigger)
        )
        with exclusive_run(self.folder):
            query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()


class StreamingUpsertTable(StreamingTable, ABC):
    """A streaming table where each micro-batch upserts only new and changed rows."""

    schema: str
    key: tuple[str, ...]

    # Bucket count. None uses the cluster's default, which can be too high for a small table.
    buckets: int | None = None

    def __init__(self, job_dir: SharedPath):
        super().__init__(job_dir)
        self.table = UpsertTable(job_dir / "table", self.schema, self.key, self.buckets)

    def read(self) -> DataFrame:
        return self.table.read()

    def compact(self) -> None:
        """Merge accumulated upserts into the table to speed up reads. Call between runs."""
        with exclusive_run(self.folder):
            self.table.compact()


class StreamingAggregate(StreamingUpsertTable, ABC):
    """A streaming aggregation whose changed groups are upserted after each micro-batch.

    Spark keeps the running aggregates in its state store and applies map-side partial aggregation,
    so a hot key shuffles only one row per task. Micro-batches never read the output table.
    """

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)
