"""Explicit schemas for all library inputs. No schema is inferred from data."""

from collections.abc import Mapping


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# Fields of a deal event in a record's JSON payload. Any field may be null or absent.
PAYLOAD_FIELDS = {
    "event_id": "string",
    "deal_id": "string",
    "event_type": "string",
    "owner": "string",
    "deal_name": "string",
    "deal_value_rm": "double",
    "old_stage": "string",
    "new_stage": "string",
    "timestamp": "string",
    "metadata": "struct<source: string, vertical: string>",
}
PAYLOAD_SCHEMA = to_ddl(PAYLOAD_FIELDS)

TOPIC_RECORD_SCHEMA = """
    record_key binary, record_value binary, topic string, record_partition int,
    record_offset bigint, record_timestamp timestamp, timestamp_type int
"""

BRONZE_SCHEMA = """
    deal_id string, raw_payload string, topic string, _kafka_partition int, _kafka_offset bigint,
    _kafka_timestamp timestamp, _ingested_at timestamp
"""

STAGED_EVENT_SCHEMA = """
    event_id string, deal_id string, event_type string, deal_owner string, deal_name string,
    deal_value decimal(10,2), old_stage string, new_stage string, event_timestamp timestamp,
    metadata_source string, deal_vertical string, _kafka_partition int, _kafka_offset bigint,
    _kafka_timestamp timestamp, _ingested_at timestamp
"""

OUTBOX_SCHEMA = """
    outbox_id bigint, event_id string, deal_id string, event_type string, owner string,
    deal_name string, deal_value_rm double, old_stage string, new_stage string,
    event_timestamp timestamp, metadata struct<source: string, vertical: string>
"""

REPORT_DATE_SCHEMA = "report_date date, report_name string"

USER_ACTIVITY_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
)

# Partition and offset, which uniquely identify a record in the topic.
TOPIC_POSITION = ("_kafka_partition", "_kafka_offset")

# Event-time sort order. A deal's events often share a timestamp, so partition and offset break
# ties in the order the events were sent. Null timestamps sort first.
EVENT_ORDER = ("event_timestamp", *TOPIC_POSITION)

# The order in which records arrived in the topic.
ARRIVAL_ORDER = ("_kafka_timestamp", *TOPIC_POSITION)
