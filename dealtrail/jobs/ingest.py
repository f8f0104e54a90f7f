"""Exactly-once ingestion of raw topic records into the append-only bronze table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from dealtrail.plans.wire import bronze_rows
from dealtrail.sources.frames import create_empty_df
from dealtrail.sources.lease import exclusive_run
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.topics import Topic
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import BRONZE

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class BronzeSummary:
    stored_rows: int
    preview: list[Row]


def ingest(
    topic: Topic, warehouse: Warehouse, keep_timestamp_type: bool = False
) -> DataFrame:
    """Ingest all records available since the last checkpoint and return the bronze table.

    Writes are idempotent, keyed by streaming query id and batch id. If a run fails between writing
    a micro-batch and committing the checkpoint, the replayed batch is not written again.
    """
    checkpoint = _checkpoint_path(warehouse)
    stream_df = bronze_rows(topic.stream(), keep_timestamp_type)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        warehouse.append(BRONZE, batch_df, label=f"{query_id}_{batch_id}")

    with exclusive_run(checkpoint):
        writer = stream_df.writeStream.foreachBatch(write_batch).option(
            "checkpointLocation", checkpoint.uri
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        if not warehouse.has(BRONZE):
            warehouse.append(
                BRONZE,
                create_empty_df(warehouse.spark, stream_df.schema),
                label="empty",
            )
    return warehouse.read(BRONZE)


def backfill(
    source_df: DataFrame, warehouse: Warehouse, label: str = "backfill"
) -> DataFrame:
    """Append externally ingested rows, once per label, and return the bronze table."""
    with exclusive_run(_checkpoint_path(warehouse)):
        warehouse.append(BRONZE, source_df, label)
    return warehouse.read(BRONZE)


def summarize_bronze(bronze: DataFrame) -> BronzeSummary:
    """Log and return the table's row count and a few sample rows for monitoring."""
    summary = BronzeSummary(bronze.count(), bronze.take(PREVIEW_ROWS))
    logger.info("Bronze holds %d rows", summary.stored_rows)
    for row in summary.preview:
        logger.info("Preview: %s", row)
    return summary


def _checkpoint_path(warehouse: Warehouse) -> SharedPath:
    return warehouse.root / "_checkpoints" / BRONZE
