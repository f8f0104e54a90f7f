"""Streaming jobs whose output depends on a deal's adjacent events, including late arrivals."""

from abc import ABC, abstractmethod
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from dealtrail.functions.clock import MICROS_PER_HOUR, elapsed_micros, elapsed_hours
from dealtrail.functions.stages import is_stage_boundary
from dealtrail.operators.changes import DELETED_COLUMN
from dealtrail.operators.timeline import Timeline, following, next_known, previous
from dealtrail.plans.events import build_deal_timeline, filter_valid_events
from dealtrail.plans.history import extract_stage_changes
from dealtrail.schemas import EVENT_ORDER, TOPIC_POSITION
from dealtrail.sources.frames import create_literal_df
from dealtrail.sources.lease import exclusive_run
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.plain_table import AtomicTable
from dealtrail.streaming.deal_history import DealHistoryJob
from dealtrail.streaming.live_table import StreamingUpsertTable
from dealtrail.vocabulary import OPEN_STAGES, QUOTED, STAGE_CHANGED, WON

# A win matches a quote only if it occurs within 14 days of the quote.
QUOTE_VALID_HOURS = 336

# An open deal is idle after more than a week without any event.
IDLE_HOURS = 168

_EPOCH = datetime.fromtimestamp(0, UTC)
_EVENT_KEY_SCHEMA = "_kafka_partition int, _kafka_offset bigint, deal_id string"


class EventSequenceTable(DealHistoryJob, StreamingUpsertTable, ABC):
    """A table keyed by event whose rows are recomputed when an adjacent event arrives."""

    key = TOPIC_POSITION

    @abstractmethod
    def revise(self, history: DataFrame) -> DataFrame:
        """Return the rows to upsert, given contiguous event ranges with an `is_new` flag."""

    def apply(self, history: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.revise(history))


class StreamingTransitions(EventSequenceTable):
    """Stage transitions with hours in stage, recomputed when a late event falls between two."""

    reads = ("deal_id", *EVENT_ORDER, "event_type", "old_stage", "new_stage")
    schema = f"""
        {_EVENT_KEY_SCHEMA}, from_stage string, to_stage string, transitioned_at timestamp,
        hours_in_stage bigint
    """

    def relevant(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream).where(is_stage_boundary())

    def revise(self, history: DataFrame) -> DataFrame:
        timeline = build_deal_timeline(history).measure(
            entered_at=previous("event_timestamp"), follows_new=previous("is_new")
        )
        affected_df = extract_stage_changes(timeline.rows).where(
            "is_new OR follows_new"
        )
        return affected_df.withColumn(
            "hours_in_stage", elapsed_hours("entered_at", "transitioned_at")
        )


class QuoteToWin(EventSequenceTable):
    """Matches each quote to its deal's first win in the next 14 days, in any arrival order."""

    reads = ("deal_id", *EVENT_ORDER, "event_type", "new_stage", "deal_value")
    reach_hours = QUOTE_VALID_HOURS
    schema = f"""
        {_EVENT_KEY_SCHEMA}, quoted_at timestamp, quoted_value decimal(10,2), won_at timestamp,
        won_value decimal(10,2), hours_to_win bigint
    """

    def relevant(self, stream: DataFrame) -> DataFrame:
        stage = col("new_stage")
        return (
            filter_valid_events(stream)
            .where((col("event_type") == STAGE_CHANGED) & stage.isin(QUOTED, WON))
            .select(
                "deal_id", *EVENT_ORDER, "deal_value", (stage == WON).alias("is_win")
            )
        )

    def revise(self, history: DataFrame) -> DataFrame:
        # Sort wins after quotes on timestamp ties, so that a simultaneous win still matches.
        timeline = Timeline.of(
            history, ["deal_id"], ["event_timestamp", "is_win", *TOPIC_POSITION]
        )
        win = when(col("is_win"), struct("event_timestamp", "deal_value", "is_new"))
        micros_to_win = elapsed_micros("event_timestamp", "win.event_timestamp")
        is_within_window = micros_to_win <= QUOTE_VALID_HOURS * MICROS_PER_HOUR
        return (
            timeline.measure(win=next_known(win))
            .rows.withColumn("win", when(is_within_window, col("win")))
            .where("NOT is_win AND (is_new OR win.is_new)")
            .select(
                *TOPIC_POSITION,
                "deal_id",
                col("event_timestamp").alias("quoted_at"),
                col("deal_value").alias("quoted_value"),
                col("win.event_timestamp").alias("won_at"),
                col("win.deal_value").alias("won_value"),
                elapsed_hours("event_timestamp", "win.event_timestamp").alias(
                    "hours_to_win"
                ),
            )
        )


class IdleAlerts(EventSequenceTable):
    """Alerts for open deals with no events for over a week.

    An open deal's latest event is stored as a pending idle period, and an alert is raised once the
    clock passes the threshold. The next event closes the period, or deletes it if the gap is a week
    or less. The clock tracks Kafka arrival times; `advance` moves it while the stream is idle. If
    `until` is set, the clock is capped at that timestamp and later events are ignored.
    """

    reads = ("deal_id", *EVENT_ORDER, "_kafka_timestamp", "new_stage", "deal_owner")
    # The key includes the start time as an integer, for which Parquet keeps min/max statistics,
    # so that time range queries can skip the files outside the range.
    key = ("since_micros", *TOPIC_POSITION)
    schema = f"""
        {_EVENT_KEY_SCHEMA}, idle_since timestamp, deal_stage string, deal_owner string,
        resumed_at timestamp, is_raised boolean, since_micros bigint
    """

    def __init__(self, folder: SharedPath, until: datetime | None = None):
        super().__init__(folder)
        self.until = until
        self._clock = AtomicTable(folder / "clock", "now timestamp")

    def relevant(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream, before=self.until)

    def revise(self, history: DataFrame) -> DataFrame:
        timeline = build_deal_timeline(history).measure(
            resumed_at=following("event_timestamp"), precedes_new=following("is_new")
        )
        idle_micros = elapsed_micros(
            "event_timestamp", coalesce("resumed_at", lit(self._now()))
        )
        return (
            timeline.rows.where(col("new_stage").isin(*OPEN_STAGES))
            .withColumn("is_raised", idle_micros > IDLE_HOURS * MICROS_PER_HOUR)
            .withColumn(DELETED_COLUMN, isnotnull("resumed_at") & ~col("is_raised"))
            .where(
                when(col("is_new"), ~col(DELETED_COLUMN)).otherwise(col("precedes_new"))
            )
            .withColumn("since_micros", unix_micros("event_timestamp"))
            .withColumnsRenamed(
                {"event_timestamp": "idle_since", "new_stage": "deal_stage"}
            )
        )

    def apply(self, history: DataFrame, batch_id: int) -> None:
        super().apply(history, batch_id)
        self._raise_due(_get_max_timestamp(history, "_kafka_timestamp"))

    def advance(self, as_of: datetime) -> int:
        """Raise the alerts due by `as_of` and return their count. Call this between runs."""
        with exclusive_run(self.folder):
            return self._raise_due(as_of)

    def read(self) -> DataFrame:
        now = lit(self.until) if self.until else current_timestamp()
        return (
            super()
            .read()
            .where("is_raised")
            .withColumn(
                "idle_hours", elapsed_hours("idle_since", coalesce("resumed_at", now))
            )
            .drop(*self.key, "is_raised")
        )

    def _now(self) -> datetime:
        return _get_max_timestamp(self._clock.read(), "now")

    def _raise_due(self, as_of: datetime) -> int:
        """Raise newly due alerts. Those due by the stored clock are already raised and not read."""
        previous_time = self._now()
        now = min(as_of, self.until or as_of)
        if now <= previous_time:
            return 0
        idle_threshold = timedelta(hours=IDLE_HOURS)
        start, end = (
            unix_micros(lit(ts - idle_threshold)) for ts in (previous_time, now)
        )
        is_due = col("since_micros").between(start, end - 1)
        due_df = self.table.read(narrow=lambda df: df.where(is_due))
        raised_count = self.table.upsert(
            due_df.where("NOT is_raised").withColumn("is_raised", lit(True))
        )
        self._clock.replace(
            create_literal_df(self.folder.spark, [(now,)], self._clock.schema)
        )
        return raised_count


def _get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return the maximum timestamp in a column, or the Unix epoch if there is none."""
    return _EPOCH + timedelta(
        microseconds=df.agg(F.max(unix_micros(column))).first()[0] or 0
    )
