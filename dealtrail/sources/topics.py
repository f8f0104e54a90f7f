"""Kafka-backed and file-backed topics of keyed records.

Both implementations return the columns of `schemas.TOPIC_RECORD_SCHEMA`. The caller always
supplies endpoints and credentials as Spark connector options.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, get, lit, pmod, when

from dealtrail import schemas
from dealtrail.functions.numbers import row_count
from dealtrail.operators.skew import find_split_points
from dealtrail.operators.timeline import Timeline, position
from dealtrail.sources.frames import read_folders, stream_files
from dealtrail.sources.lease import exclusive_run
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.scratch import ScratchDir, materialize, create_scratch_dir

# Maps record column names to those used by Spark's Kafka connector.
KAFKA_COLUMNS = {
    "record_key": "key",
    "record_value": "value",
    "topic": "topic",
    "record_partition": "partition",
    "record_offset": "offset",
    "record_timestamp": "timestamp",
    "timestamp_type": "timestampType",
}

# Kafka timestamp type for a timestamp set by the broker rather than the producer.
LOG_APPEND_TIME = 1

_WRITE_ERRORS = (PySparkException, Py4JJavaError)


class SendError(RuntimeError):
    """Raised when a send fails. For each key, `confirmed` records precede `unconfirmed` ones."""

    def __init__(self, confirmed: int, unconfirmed: DataFrame):
        super().__init__(f"A write failed after {confirmed} confirmed records")
        self.confirmed = confirmed
        self.unconfirmed = unconfirmed


class Topic(Protocol):
    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest record."""

    def send(self, records: DataFrame, order_by: Sequence[str]) -> int:
        """Append `record_key` and `record_value`, sorted by `order_by` within each key.

        The ordering must have no ties. Returns the number of records delivered, or raises
        `SendError`.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package on the classpath."""

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        records = self.spark.readStream.format("kafka").options(**options).load()
        return records.select(*KAFKA_COLUMNS.values()).toDF(*KAFKA_COLUMNS)

    def send(self, records: DataFrame, order_by: Sequence[str]) -> int:
        """Write records to Kafka, preserving per-key order.

        Kafka only guarantees order per producer, so tasks must not send the same key concurrently.
        Hot keys are split into slices that are sent in sequential waves. This is no faster, but no
        task has to sort an entire hot key, and a retried task resends only its own slice.
        """
        split_points = find_split_points(records, ["record_key"], order_by)
        if split_points is None:
            try:
                return self._send_together(records, order_by)
            except _WRITE_ERRORS as error:
                raise SendError(0, records) from error
        with ScratchDir(self.spark) as scratch:
            wave = when(split_points.is_hot, col("wave")).otherwise(0)
            sliced_df = split_points.number_slices(records, "wave").withColumn(
                "wave", wave
            )
            sliced_df.write.partitionBy("wave").parquet((scratch.folder / "waves").uri)
            wave_dirs = scratch.folder.glob("waves/wave=*")
            wave_dirs.sort(key=lambda path: int(path.name.removeprefix("wave=")))
            confirmed_count = 0
            for index, wave_dir in enumerate(wave_dirs):
                try:
                    wave_df = read_folders(self.spark, [wave_dir], records.schema)
                    confirmed_count += self._send_together(wave_df, order_by)
                except _WRITE_ERRORS as error:
                    unconfirmed_df = read_folders(
                        self.spark, wave_dirs[index:], records.schema
                    )
                    raise SendError(
                        confirmed_count, materialize(unconfirmed_df)
                    ) from error
            return confirmed_count

    def _send_together(self, records: DataFrame, order_by: Sequence[str]) -> int:
        options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }
        observation = Observation()
        (
            records.repartition("record_key")
            .sortWithinPartitions(*order_by)
            .selectExpr("record_key AS key", "record_value AS value")
            .observe(observation, row_count().alias("records"))
            .write.format("kafka")
            .options(topic=self.name, **options)
            .save()
        )
        return observation.get["records"]


@dataclass(frozen=True)
class FileTopic:
    """A file-backed topic, used as a Kafka archive or a staging directory between jobs."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    name: str = "deal_events"
    partitions: int = 8

    @classmethod
    def temporary(cls, spark: SparkSession) -> FileTopic:
        """Create an empty topic in shared scratch storage, deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark).uri)

    def records(self) -> DataFrame:
        """Read all records as a batch DataFrame."""
        return self.spark.read.load(
            self.path, self.file_format, schemas.TOPIC_RECORD_SCHEMA, **self.options
        )

    def stream(self) -> DataFrame:
        path = SharedPath(self.spark, self.path)
        return stream_files(
            path, schemas.TOPIC_RECORD_SCHEMA, self.file_format, **self.options
        )

    def send(self, records: DataFrame, order_by: Sequence[str]) -> int:
        """Append records. On failure, those before the first bad record are still delivered."""
        with exclusive_run(SharedPath(self.spark, self.path)):
            previous_offset = self._last_offset()
            try:
                self._append(records, order_by, previous_offset)
            except _WRITE_ERRORS as error:
                raise self._send_longest_start(records, order_by) from error
            return self.records().where(col("record_offset") > previous_offset).count()

    def _send_longest_start(
        self, records: DataFrame, order_by: Sequence[str]
    ) -> SendError:
        """Send the longest writable prefix and return a `SendError` with the remaining records.

        Writes are atomic, so a binary search finds the first bad record.
        """
        numbered_df = materialize(
            Timeline.of(records, [], order_by).measure(turn=position()).rows
        )
        confirmed_count = 0
        upper_bound = numbered_df.count()
        # Start with a single record to fail fast if the sink rejects all writes.
        chunk_end = 1
        while confirmed_count < chunk_end < upper_bound:
            chunk_df = numbered_df.where(
                col("turn").between(confirmed_count + 1, chunk_end)
            )
            try:
                self._append(chunk_df, order_by, self._last_offset())
                confirmed_count = chunk_end
            except _WRITE_ERRORS:
                upper_bound = chunk_end
            chunk_end = (confirmed_count + upper_bound) // 2
        return SendError(
            confirmed_count,
            numbered_df.where(col("turn") > confirmed_count).drop("turn"),
        )

    def _append(
        self, records: DataFrame, order_by: Sequence[str], last_offset: Column
    ) -> None:
        """Assign partitions and offsets to the records and write them.

        Offsets encode the order, so multiple tasks can write the same key in parallel.
        """
        partition = pmod(F.hash("record_key"), lit(self.partitions))
        assigned_df = records.withColumn("record_partition", partition)
        timeline = Timeline.of(assigned_df, ["record_partition"], order_by).measure(
            number=position()
        )
        metadata_columns = {
            "topic": lit(self.name),
            "record_offset": last_offset + col("number"),
            "record_timestamp": current_timestamp(),
            "timestamp_type": lit(LOG_APPEND_TIME),
        }
        self.write(timeline.rows.withColumns(metadata_columns))

    def write(self, records: DataFrame) -> None:
        """Append records that already have partitions and offsets assigned."""
        writer = records.select(*KAFKA_COLUMNS).write
        writer.save(self.path, self.file_format, mode="append", **self.options)

    def _last_offset(self) -> Column:
        """Return the current max offset of each row's `record_partition`, or -1 if it is empty."""
        max_offsets = dict(
            self.records().groupBy("record_partition").max("record_offset").collect()
        )
        offsets = [
            max_offsets.get(partition, -1) for partition in range(self.partitions)
        ]
        return get(lit(offsets), "record_partition")
