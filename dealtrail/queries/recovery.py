"""Recovery drills: stop a job at its worst moment, retry it, and measure what was stored.

They show on a given cluster and file system that a retry neither loses nor doubles anything.
"""

from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lit, raise_error, when

from dealtrail.functions.numbers import row_count
from dealtrail.jobs.gold import compute_control_totals
from dealtrail.jobs.ingest import backfill, ingest
from dealtrail.jobs.publish import DeliveryError, publish
from dealtrail.jobs.refresh import refresh
from dealtrail.operators.joins import union_by_name
from dealtrail.plans.wire import summarize_records_by_key
from dealtrail.queries import AS_OF
from dealtrail.sources import inputs
from dealtrail.sources.frames import create_empty_df
from dealtrail.sources.scratch import materialize
from dealtrail.sources.topics import FileTopic
from dealtrail.sources.warehouse import Draft, Warehouse
from dealtrail.tables import REFRESHED_TABLES, TRANSITIONS, gold

_RESTART_REPORT_SCHEMA = """
    run_number int, model_name string, row_count bigint, distinct_keys bigint,
    measure_total decimal(38,2)
"""


class PlannedStop(RuntimeError):
    """Ends a run on purpose."""


class FailAfterAppend(Warehouse):
    """Stops ingestion when a batch is stored but the checkpoint does not say so yet."""

    def append(self, table: str, rows: DataFrame, label: str) -> None:
        super().append(table, rows, label)
        raise PlannedStop(f"Stopped after appending to {table}")


class FailAfterDimension(Warehouse):
    """Stops a refresh when the dimension is in service and the next table's files are left over."""

    def publish(self, draft: Draft) -> DataFrame:
        if draft.table == gold(TRANSITIONS):
            raise PlannedStop(f"Stopped before publishing {draft.table}")
        return super().publish(draft)


@dataclass(frozen=True, kw_only=True)
class FailOnLaterEvents(FileTopic):
    """Fails any write that holds an event from `refuses_from` on."""

    refuses_from: datetime

    def write(self, records: DataFrame) -> None:
        is_refused = col("event_timestamp") >= self.refuses_from
        refusal = when(is_refused, raise_error("The destination refuses this record"))
        super().write(
            records.withColumn("record_value", refusal.otherwise(col("record_value")))
        )


def publish_failure_recovery(
    spark: SparkSession,
    data_dir: str,
    refused_from: datetime = datetime(2024, 4, 15, tzinfo=UTC),
) -> DataFrame:
    """Publish to a topic that fails partway, send the rest, and count each key's records."""
    pending = outbox = inputs.outbox(spark, data_dir)
    topic = FileTopic.temporary(spark)
    failing = FailOnLaterEvents(spark, topic.path, refuses_from=refused_from)
    reports = []
    for number, destination in enumerate([failing, topic], start=1):
        try:
            report, pending = publish(pending, destination), pending.limit(0)
        except DeliveryError as error:
            report, pending = error.report, error.undelivered
        stored = materialize(summarize_records_by_key(outbox, topic.records()))
        reports.append(
            stored.select(
                lit(number).alias("run_number"),
                "*",
                lit(report.delivered + report.failed)
                .cast("bigint")
                .alias("offered_records"),
                lit(report.delivered).cast("bigint").alias("delivered_records"),
                lit(report.failed).cast("bigint").alias("failed_records"),
                lit(not report.failed).alias("succeeded"),
            )
        )
    return union_by_name(reports)


def bronze_ingest_resume(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 4, 15, tzinfo=UTC),
) -> DataFrame:
    """Land the topic in three runs, the second of which crashes, and measure bronze after each.

    The first run sees the records that had arrived by `first_run_at`, and the third nothing new.
    """
    records = inputs.topic(spark, data_dir).records()
    is_early = col("record_timestamp") < first_run_at
    topic = FileTopic.temporary(spark)
    warehouse = Warehouse.temporary(spark)

    def run(number: int) -> DataFrame:
        partitions = ingest(topic, warehouse).groupBy("_kafka_partition")
        return materialize(
            partitions.agg(
                lit(number).alias("run_number"),
                row_count().alias("stored_rows"),
                count_distinct("_kafka_offset").alias("distinct_offsets"),
                F.max("_kafka_offset").alias("last_offset"),
            )
        )

    records.where(is_early).write.mode("append").parquet(topic.path)
    first = run(1)
    records.where(~is_early).write.mode("append").parquet(topic.path)
    try:
        ingest(topic, FailAfterAppend(spark, warehouse.root, warehouse.name))
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise

    by_run = Window.partitionBy("_kafka_partition").orderBy("run_number")
    added = (col("stored_rows") - lag("stored_rows", 1, 0).over(by_run)).alias(
        "added_rows"
    )
    return union_by_name([first, run(2), run(3)]).select(
        "run_number",
        "_kafka_partition",
        "stored_rows",
        added,
        "distinct_offsets",
        "last_offset",
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Stop a refresh partway through gold, run it twice more, and measure the tables after each."""
    topic = inputs.topic(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    backfill(inputs.read_raw_events(spark, data_dir), warehouse)
    with suppress(PlannedStop):
        refresh(topic, FailAfterDimension(spark, warehouse.root, warehouse.name), as_of)

    reports = [create_empty_df(spark, _RESTART_REPORT_SCHEMA)]
    for number in (2, 3):
        if refresh(topic, warehouse, as_of).gate.passed:
            stored = {
                name: warehouse.read(table) for name, table in REFRESHED_TABLES.items()
            }
            totals = compute_control_totals(stored)
            reports.append(materialize(totals).withColumn("run_number", lit(number)))
    return union_by_name(reports)
