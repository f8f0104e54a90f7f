"""Shared filters, ordering and aggregates for staged events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from dealtrail.operators.timeline import Timeline
from dealtrail.schemas import EVENT_ORDER


def filter_valid_events(events: DataFrame, before: datetime | None = None) -> DataFrame:
    """Return events with a deal id and timestamp, optionally only those earlier than `before`."""
    valid_df = events.where("deal_id IS NOT NULL AND event_timestamp IS NOT NULL")
    return (
        valid_df if before is None else valid_df.where(col("event_timestamp") < before)
    )


def filter_arrived_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events that arrived before `cutoff`, as a job run at that time would have seen."""
    return events.where(col("_kafka_timestamp") < cutoff)


def build_deal_timeline(events: DataFrame) -> Timeline:
    """Order each deal's events by event time. Null deal ids are grouped as one deal."""
    return Timeline.of(events, ["deal_id"], EVENT_ORDER)


def sortable_event_struct(*columns: str, where: Column | None = None) -> Column:
    """Pack columns into a struct that sorts in event order, or null if `where` is not true."""
    event = struct(*EVENT_ORDER, *columns)
    return event if where is None else when(where, event)


def first_event(*columns: str, where: Column | None = None) -> Column:
    """Return the group's first event. Partial aggregation reduces hot keys before the shuffle."""
    return F.min(sortable_event_struct(*columns, where=where))


def last_event(*columns: str, where: Column | None = None) -> Column:
    """Return the group's last event. Partial aggregation reduces hot keys before the shuffle."""
    return F.max(sortable_event_struct(*columns, where=where))
