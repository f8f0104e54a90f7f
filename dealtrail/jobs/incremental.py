"""Incremental tables that merge new and late-arriving events and always match a full rebuild."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnull, struct

from dealtrail.operators.changes import diff_by_key
from dealtrail.operators.days import explode_selected_days
from dealtrail.operators.joins import MAX_HASHED_KEYS, hashed_semi_join
from dealtrail.operators.sizes import get_broadcast_threshold, estimate_size_bytes
from dealtrail.operators.skew import salted_join
from dealtrail.operators.timeline import TimelineFactory, Timeline
from dealtrail.plans import history, silver
from dealtrail.schemas import ARRIVAL_ORDER, EVENT_ORDER, TOPIC_POSITION
from dealtrail.session import clone_session
from dealtrail.sources.frames import (
    ZSTD_PARQUET_OPTIONS,
    create_literal_df,
    read_folders,
)
from dealtrail.sources.keyed_table import UpsertTable
from dealtrail.sources.loads import FULL_LOAD, Load, LoadFolder
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.plain_table import AtomicTable
from dealtrail.sources.scratch import ScratchDir

_DEAL_SCHEMA = (
    "deal_id string, deal_owner string, deal_name string, deal_value decimal(10,2)"
)
_DEAL_STATE_SCHEMA = f"{_DEAL_SCHEMA}, deal_stage string, deal_vertical string"


class IncrementalSilver:
    """The silver table, maintained by merging bronze increments.

    Event ids are retained indefinitely, so duplicates are detected however late they arrive.
    """

    def __init__(self, folder: SharedPath):
        self.table = UpsertTable(
            folder, f"identity string, {silver.SILVER_SCHEMA}", ["identity"]
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("identity")

    def merge(
        self, increment: DataFrame, changed_deals: AtomicTable | None = None
    ) -> int:
        """Upsert new events, and duplicates that arrived earlier than the stored record.

        Only the increment is parsed. Returns the number of rows written, which is 0 for a replay.
        If `changed_deals` is given, the ids of all deals that gain or lose an event are appended
        to it before the upsert, so a crash cannot cause downstream tables to miss a change.
        """
        incoming = silver.clean_events(increment).withColumn(
            "identity", silver.event_dedup_key()
        )
        if self.table.is_new() and changed_deals is None:
            return self.table.replace(incoming)
        with ScratchDir(increment.sparkSession) as scratch:
            incoming = scratch.materialize(incoming, **ZSTD_PARQUET_OPTIONS)
            existing = self._stored_copies(incoming)
            if changed_deals is None:
                return self.table.upsert(self._first_copies(incoming, existing))
            changes = self._first_copies(incoming, scratch.materialize(existing))
            deal_ids = expr(
                "if(replaces IS NULL, array(deal_id), array(deal_id, replaces.deal_id))"
            )
            changed_deals.append(
                changes.select(explode(deal_ids).alias("deal_id")).distinct()
            )
            return self.table.upsert(changes)

    def _stored_copies(self, incoming: DataFrame) -> DataFrame:
        """Look up the arrival order and deal id of stored events that match an incoming key."""
        existing_record = struct(struct(*ARRIVAL_ORDER).alias("arrival"), "deal_id")
        return self.table.lookup(incoming).select(
            "identity", existing_record.alias("replaces")
        )

    @staticmethod
    def _first_copies(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Keep rows that are new or arrived before the stored duplicate given in `replaces`."""
        is_first = isnull("replaces") | (
            struct(*ARRIVAL_ORDER) < col("replaces.arrival")
        )
        return incoming.join(existing, "identity", "left").where(is_first)


class AffectedDeals:
    """The deals in an increment: all their `events`, and a `narrow` filter for other DataFrames."""

    def __init__(self, increment: DataFrame, events: DataFrame, scratch: ScratchDir):
        self.narrow = _build_affected_deals_filter(increment, scratch)
        self.events = scratch.materialize(self.narrow(events), **ZSTD_PARQUET_OPTIONS)


class PerDealTable(ABC):
    """A model whose rows depend only on their own deal's events and can be recomputed per deal."""

    schema: str
    key: tuple[str, ...]
    reads = (
        "deal_id",
        *EVENT_ORDER,
        "deal_owner",
        "deal_name",
        "deal_value",
        "deal_vertical",
    )

    def __init__(self, folder: SharedPath):
        self.table = UpsertTable(folder, self.schema, self.key)

    @abstractmethod
    def build(
        self, events: DataFrame, make_timeline: TimelineFactory = Timeline.of
    ) -> DataFrame:
        """Build the model's rows. `events` must contain the full history of each of its deals."""

    def rebuild(
        self, events: DataFrame, make_timeline: TimelineFactory = Timeline.of
    ) -> int:
        return self.table.replace(self.build(events, make_timeline))

    def merge(
        self,
        increment: DataFrame,
        events: DataFrame,
        affected: AffectedDeals | None = None,
        make_timeline: TimelineFactory = Timeline.of,
    ) -> int:
        """Recompute the deals in `increment` and upsert the rows that changed.

        `events` is the stored event table, including the increment. The model's own rows are not
        enough, because a late event can turn an earlier no-op event into a real change.
        Callers merging several tables can reuse `affected` and the splits in `make_timeline`.
        Returns the number of rows inserted, updated or deleted, which is 0 for a replay.
        """
        if self.table.is_new():
            return self.rebuild(events, make_timeline)
        with ScratchDir(events.sparkSession) as scratch:
            affected = affected or AffectedDeals(
                increment, events.select(*self.reads), scratch
            )
            existing = self.table.read(narrow=affected.narrow)
            rebuilt = self.build(affected.events, make_timeline)
            return self.table.upsert(diff_by_key(existing, rebuilt, self.key))


def _build_affected_deals_filter(
    increment: DataFrame, scratch: ScratchDir
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters rows to the increment's deals before any shuffle."""
    deal_counts = scratch.materialize(increment.groupBy("deal_id").count())
    exceeds_broadcast = (
        0
        <= get_broadcast_threshold(deal_counts.sparkSession)
        < estimate_size_bytes(deal_counts)
    )
    if exceeds_broadcast and deal_counts.count() <= MAX_HASHED_KEYS:
        # Hash collisions are harmless: the extra deals are recomputed and come out unchanged.
        return lambda df: hashed_semi_join(df, deal_counts, ["deal_id"])
    # Without a broadcast, Spark's runtime Bloom filter prunes rows (by default, scans over 10 GB).
    # Spark only builds one from a filtered join side, hence the always-true predicate.
    deal_ids = deal_counts.where("count > 0").select("deal_id")
    return lambda df: salted_join(df, deal_ids, ["deal_id"], "left_semi")


class IncrementalDimension(PerDealTable):
    """The SCD Type 2 deal dimension. Late events may close, split, renumber or delete versions."""

    key = ("deal_id", "version_number")
    reads = (*PerDealTable.reads, "new_stage")
    schema = f"""
        deal_surrogate_key string, {_DEAL_STATE_SCHEMA}, valid_from timestamp, valid_to timestamp,
        is_current boolean, version_number bigint
    """

    def build(
        self, events: DataFrame, make_timeline: TimelineFactory = Timeline.of
    ) -> DataFrame:
        return history.build_numbered_versions(events, make_timeline)

    def read(self) -> DataFrame:
        return self.table.read().drop("version_number")


class IncrementalTransitions(PerDealTable):
    """The transition fact table. A late event changes the next transition's `hours_in_stage`."""

    key = ("deal_id", *TOPIC_POSITION)
    reads = (*PerDealTable.reads, "event_type", "old_stage", "new_stage")
    schema = f"""
        {_DEAL_SCHEMA}, deal_vertical string, from_stage string, to_stage string,
        transitioned_at timestamp, hours_in_stage bigint, _kafka_partition int, _kafka_offset bigint
    """

    def build(
        self, events: DataFrame, make_timeline: TimelineFactory = Timeline.of
    ) -> DataFrame:
        return history.build_transitions_with_offsets(events, make_timeline)

    def read(self) -> DataFrame:
        return self.table.read().drop(*TOPIC_POSITION)


def merge_history(
    dimension: IncrementalDimension,
    transitions: IncrementalTransitions,
    increment: DataFrame,
    events: DataFrame,
) -> tuple[int, int]:
    """Merge both tables, reading the affected deals and detecting hot keys only once."""
    events = events.select(*dict.fromkeys(dimension.reads + transitions.reads))
    with ScratchDir(events.sparkSession) as scratch:
        needs_all_deals = dimension.table.is_new() or transitions.table.is_new()
        affected = (
            None if needs_all_deals else AffectedDeals(increment, events, scratch)
        )
        make_event_timeline, make_boundary_timeline = history.build_timeline_factories(
            affected.events if affected else events
        )
        return (
            dimension.merge(increment, events, affected, make_event_timeline),
            transitions.merge(increment, events, affected, make_boundary_timeline),
        )


class IncrementalSnapshot:
    """A daily snapshot partitioned by day. Updates write only the partitions that changed.

    Each update also stores a manifest mapping days to folders, and the date intervals the days
    were built from. Diffing the intervals identifies changed days without reading or shuffling the
    stored snapshot, which is many times larger.
    """

    _SPANS = f"{_DEAL_STATE_SCHEMA}, first_day date, last_day date"
    _DAY_FOLDERS = "snapshot_date date, folder string"

    # Partitions inherit the intervals' sort order. Clustering similar strings improves compression.
    _SPAN_ORDER = ("deal_vertical", "deal_name", "deal_id", "first_day")

    # Each task keeps one file open per day being written and buffers a row group for each.
    _DAYS_PER_WRITE = 12
    _DAY_FILES = ZSTD_PARQUET_OPTIONS | {
        "parquet.block.size": 8 << 20,
        "parquet.writer.version": "v2",
    }

    def __init__(self, folder: SharedPath):
        self.spark = folder.spark
        self.days = folder / "days"
        self.updates = LoadFolder(folder / "updates")

    def day_folders(self) -> dict[date, str]:
        """Map each stored day to its partition folder, relative to `days`."""
        return dict(self._of_last_update("day_folders", self._DAY_FOLDERS).collect())

    def read(self, since: date = date.min) -> DataFrame:
        folders = [
            self.days / name for day, name in self.day_folders().items() if day >= since
        ]
        return read_folders(
            self.spark, folders, f"snapshot_date date, {_DEAL_STATE_SCHEMA}"
        )

    def update(self, dimension: DataFrame, as_of: date) -> dict[date, int]:
        """Atomically update the table to match the snapshot of `dimension` up to `as_of`.

        Returns the number of changed deals for each day that was added, restated or emptied.
        """
        load = self.updates.begin(FULL_LOAD)
        sorted_intervals = history.build_snapshot_intervals(
            dimension, as_of
        ).sortWithinPartitions(*self._SPAN_ORDER)
        sorted_intervals.write.options(**ZSTD_PARQUET_OPTIONS).parquet(
            (load.folder / "spans").uri
        )
        intervals = read_folders(self.spark, [load.folder / "spans"], self._SPANS)
        previous_intervals = self._of_last_update("spans", self._SPANS)
        changes = dict(history.diff_snapshots(previous_intervals, intervals).collect())

        folders = {
            day: name for day, name in self.day_folders().items() if day not in changes
        }
        if changes:
            folders |= self._write_days(load, sorted(changes))
        manifest = create_literal_df(self.spark, folders.items(), self._DAY_FOLDERS)
        manifest.write.parquet((load.folder / "day_folders").uri)
        load.commit()
        return changes

    def expired_days(self) -> list[SharedPath]:
        """Return the partition folders that have been superseded by a later update."""
        last_committed = self.updates.last_number()
        in_use = set(self.day_folders().values())
        return [
            path
            for path in self.days.glob("*/day=*")
            if Load(path.parent).number <= last_committed
            and f"{path.parent.name}/{path.name}" not in in_use
        ]

    def _of_last_update(self, subfolder: str, schema: str) -> DataFrame:
        folders = [load.folder / subfolder for load in self.updates.live()]
        return read_folders(self.spark, folders, schema)

    def _write_days(self, load: Load, days: list[date]) -> dict[date, str]:
        """Explode the load's intervals into daily partitions without a shuffle or sort."""
        # Spark sorts each task's rows by day unless the writer limit exceeds the number of days.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(self._DAYS_PER_WRITE + 1)
        }
        session = clone_session(self.spark, writer_conf)
        intervals = read_folders(session, [load.folder / "spans"], self._SPANS)
        load_name = load.folder.name
        target = self.days / load_name
        for start in range(0, len(days), self._DAYS_PER_WRITE):
            daily_df = explode_selected_days(
                intervals, days[start : start + self._DAYS_PER_WRITE], "day"
            )
            writer = daily_df.withColumn("snapshot_date", col("day")).write.partitionBy(
                "day"
            )
            writer.options(**self._DAY_FILES).mode("append").parquet(target.uri)
        written_days = [
            folder.name.removeprefix("day=") for folder in target.glob("day=*")
        ]
        return {
            date.fromisoformat(day): f"{load_name}/day={day}" for day in written_days
        }
