"""Builders for small test input tables. All deals, owners and payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2024, 3, 1, tzinfo=UTC)

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_ARRIVAL_FIELDS = {
    "_kafka_partition": pa.int32(),
    "_kafka_offset": pa.int64(),
    "_kafka_timestamp": _INSTANT,
    "_ingested_at": _INSTANT,
}
TABLE_SCHEMAS = {
    "staged_deal_events": {
        **dict.fromkeys(
            ["event_id", "deal_id", "event_type", "deal_owner", "deal_name"], _TEXT
        ),
        "deal_value": pa.decimal128(10, 2),
        **dict.fromkeys(["old_stage", "new_stage"], _TEXT),
        "event_timestamp": _INSTANT,
        **dict.fromkeys(["metadata_source", "deal_vertical"], _TEXT),
        **_ARRIVAL_FIELDS,
    },
    "raw_deal_events": {
        **dict.fromkeys(["deal_id", "raw_payload", "topic"], _TEXT),
        **_ARRIVAL_FIELDS,
    },
    "deal_topic": {
        "record_key": pa.binary(),
        "record_value": pa.binary(),
        "topic": _TEXT,
        "record_partition": pa.int32(),
        "record_offset": pa.int64(),
        "record_timestamp": _INSTANT,
        "timestamp_type": pa.int32(),
    },
    "crm_outbox": {
        "outbox_id": pa.int64(),
        **dict.fromkeys(
            ["event_id", "deal_id", "event_type", "owner", "deal_name"], _TEXT
        ),
        "deal_value_rm": pa.float64(),
        **dict.fromkeys(["old_stage", "new_stage"], _TEXT),
        "event_timestamp": _INSTANT,
        "metadata": pa.struct({"source": _TEXT, "vertical": _TEXT}),
    },
    "report_dates": {"report_date": pa.date32(), "report_name": _TEXT},
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": _TEXT,
    },
}


def at(hours: float | None) -> datetime | None:
    """Return the timestamp `hours` after the start of March 2024 (UTC)."""
    return None if hours is None else START + timedelta(hours=hours)


def event(
    deal: str | None, hours: float | None, stage_spec: str, **overrides: object
) -> dict:
    """Build a staged event from a spec: "Enquiry" (create), "Enquiry>Won" (transition) or "=Won" (update)."""
    if stage_spec.startswith("="):
        event_type = "value_updated"
        old_stage = stage_spec[1:] or None
        new_stage = stage_spec[1:] or None
    elif ">" in stage_spec:
        old_stage, new_stage = stage_spec.split(">")
        event_type = "deal_lost" if new_stage == "Lost" else "stage_changed"
    else:
        event_type = "deal_created"
        old_stage = None
        new_stage = stage_spec
    row = {
        "deal_id": deal,
        "event_type": event_type,
        "old_stage": old_stage,
        "new_stage": new_stage,
        "event_timestamp": at(hours),
        "deal_owner": "ana",
        "deal_name": "roof",
        "deal_value": 100,
        "metadata_source": "web",
        "deal_vertical": "solar",
    } | overrides
    return row | {
        "deal_value": None if row["deal_value"] is None else Decimal(row["deal_value"])
    }


def add_arrival_metadata(rows: Iterable[Mapping], first_offset: int = 0) -> list[dict]:
    """Add sequential Kafka offsets, arrival times and event IDs, keeping any existing values."""
    return [
        {
            "event_id": f"e{offset}",
            "topic": "deals",
            "_kafka_partition": 0,
            "_kafka_offset": offset,
            "_kafka_timestamp": at(offset),
            "_ingested_at": at(offset),
            **row,
        }
        for offset, row in enumerate(rows, first_offset)
    ]


def payload(**overrides: object) -> str:
    """Return the JSON payload of a valid `deal_created` event, with optional field overrides."""
    defaults = {
        "event_id": "e1",
        "deal_id": "d1",
        "event_type": "deal_created",
        "owner": "ana",
        "deal_name": "roof",
        "deal_value_rm": 100,
        "old_stage": None,
        "new_stage": "Enquiry",
        "timestamp": "2024-03-01T08:00:00+08:00",
        "metadata": {"source": "web", "vertical": "solar"},
    }
    return json.dumps(defaults | overrides)


def as_record(bronze_row: Mapping) -> dict:
    key = bronze_row.get("deal_id")
    value = bronze_row["raw_payload"]
    return {
        "record_key": None if key is None else key.encode(),
        "record_value": None if value is None else value.encode(),
        "topic": bronze_row["topic"],
        "record_partition": bronze_row["_kafka_partition"],
        "record_offset": bronze_row["_kafka_offset"],
        "record_timestamp": bronze_row["_kafka_timestamp"],
        "timestamp_type": 0,
    }


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[name]))


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def staged(spark: SparkSession, *events: Mapping, first_offset: int = 0) -> DataFrame:
    rows = add_arrival_metadata(events, first_offset)
    return spark.createDataFrame(table("staged_deal_events", rows))


def bronze(
    spark: SparkSession, *payloads: str | None, first_offset: int = 0
) -> DataFrame:
    rows = add_arrival_metadata(
        ({"raw_payload": text} for text in payloads), first_offset
    )
    return spark.createDataFrame(table("raw_deal_events", rows))


def records(
    spark: SparkSession, *payloads: str | None, first_offset: int = 0
) -> DataFrame:
    rows = add_arrival_metadata(
        ({"raw_payload": text} for text in payloads), first_offset
    )
    return spark.createDataFrame(table("deal_topic", map(as_record, rows)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect some or all columns as sorted tuples, with nulls first and timezone-aware timestamps."""
    selected_df = df.select(*columns) if columns else df
    sorted_table = selected_df.orderBy(*selected_df.columns).toArrow()
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )
