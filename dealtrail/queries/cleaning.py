"""Bronze-to-silver cleaning queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, size, when

from dealtrail.jobs.silver import (
    publish_staging_view,
    rebuild_silver,
    replay_quarantine,
    split_quarantine,
)
from dealtrail.operators.joins import union_by_name
from dealtrail.plans import silver
from dealtrail.schemas import TOPIC_POSITION
from dealtrail.sources import inputs
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import QUARANTINE, SILVER, VALID_EVENTS


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze payload into a flat, typed event. Malformed payloads are kept as nulls."""
    events_df = silver.parse_payloads(inputs.read_raw_events(spark, data_dir))
    return events_df.select(
        *silver.EVENT_COLUMNS, *TOPIC_POSITION, "_kafka_timestamp", "is_malformed"
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, validate and write silver: the first arrival of each event, with quality flags."""
    warehouse = Warehouse.temporary(spark)
    rebuild_silver(inputs.read_raw_events(spark, data_dir), warehouse)
    return silver.with_flag_text(warehouse.read(SILVER))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the rebuild, returning bronze, silver and duplicate counts and the gate result."""
    bronze_df = inputs.read_raw_events(spark, data_dir)
    return silver.gate(bronze_df, silver.clean_events(bronze_df))


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, publish the staging view with business column names, and query that view."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        SILVER, silver.clean_events(inputs.read_raw_events(spark, data_dir))
    )
    return silver.with_flag_text(publish_staging_view(warehouse))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined events separately, and return their destinations and reasons."""
    bronze_df = inputs.read_raw_events(spark, data_dir)
    valid_df, quarantine_df = split_quarantine(bronze_df, Warehouse.temporary(spark))
    destinations = {"valid": valid_df, "quarantine": quarantine_df}
    combined_df = union_by_name(
        df.withColumn("destination", lit(name)) for name, df in destinations.items()
    )
    reasons = concat_ws(",", "reasons").alias("reasons")
    return combined_df.select(
        *TOPIC_POSITION, "event_id", "deal_id", "destination", reasons, "raw_payload"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined events that use an alternative amount or timestamp format.

    Returns every replayed event, whether or not it was recovered.
    """
    warehouse = Warehouse.temporary(spark)
    split_quarantine(inputs.read_raw_events(spark, data_dir), warehouse)
    replayed_df = replay_quarantine(warehouse)
    return replayed_df.select(
        *TOPIC_POSITION,
        "event_id",
        "deal_value_rm",
        "event_timestamp",
        "is_repaired",
        concat_ws(",", "reasons").alias("reasons"),
        when(size("reasons") == 0, "valid")
        .otherwise("quarantine")
        .alias("destination"),
        lit(warehouse.read(VALID_EVENTS).count()).cast("bigint").alias("valid_rows"),
        lit(warehouse.read(QUARANTINE).count()).cast("bigint").alias("quarantine_rows"),
    )
