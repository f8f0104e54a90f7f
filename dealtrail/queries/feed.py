"""Audits of the event feed."""

from pyspark.sql import DataFrame, SparkSession

from dealtrail.operators.frequent import find_frequent_values
from dealtrail.plans import feed_audit
from dealtrail.sources import inputs


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids in bronze and report whether the duplicates conflict."""
    return feed_audit.duplicate_event_ids(inputs.read_raw_events(spark, data_dir))


def double_saved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events saved under different ids, which deduplication by id cannot catch."""
    return feed_audit.find_duplicate_events(inputs.read_staged_events(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that were skipped or duplicated during ingestion."""
    return feed_audit.find_offset_gaps_and_duplicates(
        inputs.read_raw_events(spark, data_dir)
    )


def record_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose key does not match the deal id in their payload."""
    return feed_audit.find_record_key_mismatches(
        inputs.read_raw_events(spark, data_dir)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types producers send, to show what the schema drops or misparses."""
    return feed_audit.detect_payload_schema_drift(
        inputs.read_raw_events(spark, data_dir)
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag and out-of-order delivery for each source system."""
    return feed_audit.profile_arrival_lag(inputs.read_staged_events(spark, data_dir))


def hot_deal_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find hot keys: deals and owners that account for at least `share` of all events."""
    events_df = inputs.read_staged_events(spark, data_dir)
    hot_keys_df = find_frequent_values(events_df, ["deal_id", "deal_owner"], share)
    return hot_keys_df.withColumnRenamed("rows", "approx_rows")
