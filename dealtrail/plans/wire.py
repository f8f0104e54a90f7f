"""Wire format: serialize CRM events to topic records, and decode records into bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, struct, to_json, when

from dealtrail.functions.clock import format_iso_timestamp
from dealtrail.operators.timeline import Timeline, position
from dealtrail.schemas import PAYLOAD_SCHEMA, PAYLOAD_FIELDS
from dealtrail.vocabulary import WIRE_UTC_OFFSET_HOURS

# Each deal's records are sent in event-time order, with ties broken by outbox order.
SEND_ORDER = ("event_timestamp", "outbox_id")


def encode_events(outbox_df: DataFrame) -> DataFrame:
    """Serialize each outbox event as a JSON record with explicit nulls, keyed by deal id.

    JSON has no NaN or infinity, so such amounts become null. The `SEND_ORDER` columns are kept.
    """
    amount = col("deal_value_rm")
    formatted_df = outbox_df.withColumns(
        {
            "deal_value_rm": when(F.abs(amount) < float("inf"), amount),
            "timestamp": format_iso_timestamp("event_timestamp", WIRE_UTC_OFFSET_HOURS),
        }
    )
    payload = to_json(struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"})
    return formatted_df.select(
        col("deal_id").cast("binary").alias("record_key"),
        payload.cast("binary").alias("record_value"),
        *SEND_ORDER,
    )


def build_delivery_log(records_df: DataFrame) -> DataFrame:
    """Decode topic records to strings and number them in delivery order within each key."""
    timeline = Timeline.of(
        records_df, ["record_key"], ["record_partition", "record_offset"]
    )
    numbered_df = timeline.measure(send_position=position()).rows
    payload = col("record_value").cast("string")
    return numbered_df.withColumn("event", from_json(payload, PAYLOAD_SCHEMA)).select(
        col("record_key").cast("string"),
        "send_position",
        payload,
        "event.event_id",
        "event.deal_name",
        "event.deal_value_rm",
        col("event.timestamp").alias("wire_timestamp"),
        "event.metadata.vertical",
    )


def summarize_records_by_key(outbox_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the topic's record count and last event id for each key in the outbox or topic."""
    stored_df = records_df.select(
        col("record_key").cast("string"),
        struct("record_partition", "record_offset", "record_value").alias("record"),
    )
    outbox_keys_df = outbox_df.select(col("deal_id").alias("record_key"))
    last_payload = F.max("record")["record_value"].cast("string")
    return (
        stored_df.unionByName(outbox_keys_df, allowMissingColumns=True)
        .groupBy("record_key")
        .agg(
            count("record").alias("stored_records"),
            from_json(last_payload, "event_id string")["event_id"].alias(
                "last_event_id"
            ),
        )
    )


def bronze_rows(records_df: DataFrame, keep_timestamp_type: bool = False) -> DataFrame:
    """Convert batch or streaming topic records to bronze rows, decoded as UTF-8 but not parsed."""
    columns = [
        "CAST(record_key AS string) AS deal_id",
        "CAST(record_value AS string) AS raw_payload",
        "topic",
        "record_partition AS _kafka_partition",
        "record_offset AS _kafka_offset",
        "record_timestamp AS _kafka_timestamp",
        "current_timestamp() AS _ingested_at",
    ]
    if keep_timestamp_type:
        columns.append("timestamp_type AS _kafka_timestamp_type")
    return records_df.selectExpr(*columns)
