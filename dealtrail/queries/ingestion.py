"""Queries that publish events to the topic and ingest them into bronze."""

from pyspark.sql import DataFrame, SparkSession

from dealtrail.jobs.ingest import backfill, ingest, summarize_bronze
from dealtrail.jobs.publish import publish
from dealtrail.plans import feed_audit, wire
from dealtrail.sources import inputs
from dealtrail.sources.topics import FileTopic
from dealtrail.sources.warehouse import Warehouse


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending records, unparsed, into a new bronze table and return it."""
    bronze_df = ingest(inputs.topic(spark, data_dir), Warehouse.temporary(spark))
    summarize_bronze(bronze_df)
    return bronze_df


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records with a new envelope column to bronze, leaving existing rows unchanged."""
    warehouse = Warehouse.temporary(spark)
    backfill(inputs.read_raw_events(spark, data_dir), warehouse)
    bronze_df = ingest(
        inputs.topic(spark, data_dir), warehouse, keep_timestamp_type=True
    )
    return bronze_df.drop("_ingested_at")


def publish_deal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as keyed JSON records and return a log of deliveries and their order."""
    topic = FileTopic.temporary(spark)
    publish(inputs.outbox(spark, data_dir), topic)
    return wire.build_delivery_log(topic.records())


def publish_roundtrip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, ingest and parse the outbox, then report lost or altered data per event ID."""
    outbox_df = inputs.outbox(spark, data_dir)
    topic = FileTopic.temporary(spark)
    publish(outbox_df, topic)
    return feed_audit.reconcile(outbox_df, ingest(topic, Warehouse.temporary(spark)))
