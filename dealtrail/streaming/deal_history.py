"""Streaming jobs that need a deal's event history, including for arbitrarily late events."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from dealtrail.functions.clock import HOURS_PER_DAY, MICROS_PER_HOUR
from dealtrail.operators.dedup import first_per_key
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.skew import salted_join
from dealtrail.schemas import EVENT_ORDER, TOPIC_POSITION
from dealtrail.sources.frames import read_folders
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.scratch import ScratchDir
from dealtrail.streaming.live_table import StreamingTable


class DealHistoryJob(StreamingTable, ABC):
    """Base class for jobs that process each micro-batch with the surrounding event history.

    Keeping events in streaming state would put a hot deal's entire history in one value in one
    task. Instead, events go to an append-only log partitioned by event day, and the state store
    only tracks the days on which each deal has events. A batch reads only the log partitions
    around its own events, and none for new deals, so its cost does not grow with the stream's age.
    """

    # Lookback window: how far back a new event can affect others, beyond its direct predecessor.
    reach_hours = 0

    def __init__(self, job_dir: SharedPath):
        super().__init__(job_dir)
        self.log = job_dir / "events"

    @abstractmethod
    def relevant(self, stream: DataFrame) -> DataFrame:
        """Return the events this job processes. Each must have a deal ID and a timestamp."""

    @abstractmethod
    def apply(self, history_df: DataFrame, batch_id: int) -> None:
        """Update the output from each affected deal's recent events. `is_new` marks this batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the new events with one state row per affected deal."""
        events = self.relevant(stream).withColumn(
            "day", _to_epoch_day(unix_micros("event_timestamp"))
        )
        deals = events.groupBy("deal_id").agg(
            collect_set("day").alias("days"), count("*").alias("events_so_far")
        )
        return union_by_name([events, deals])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful query's session, so move the batch to the main session.
        with ScratchDir(self.folder.spark) as scratch:
            batch_df = scratch.materialize(batch_df)
            new_events = batch_df.where("days IS NULL").drop("days", "events_so_far")
            new_events = new_events.withColumn("batch_id", lit(batch_id).cast("bigint"))
            log_writer = new_events.hint("rebalance", "day").write.partitionBy("day")
            log_writer.mode("append").parquet(self.log.uri)

            history_df = new_events.drop("day")
            existing_deals = scratch.materialize(self._returning_deals(batch_df))
            # Safe to collect: there is at most one row per calendar day.
            if days := existing_deals.select(explode("days")).distinct().collect():
                partition_dirs = [self.log / f"day={day}" for (day,) in days]
                log_df = read_folders(
                    self.folder.spark, partition_dirs, history_df.schema
                )
                prior_df = _get_recent_events(
                    log_df.where(col("batch_id") < batch_id), existing_deals
                )
                history_df = history_df.unionByName(scratch.materialize(prior_df))
            self.apply(
                history_df.withColumn("is_new", col("batch_id") == batch_id), batch_id
            )

    def _returning_deals(self, batch_df: DataFrame) -> DataFrame:
        """Return previously seen deals with their lookback start (`since`) and `days` to read."""
        lookback_start = (
            unix_micros(F.min("event_timestamp")) - self.reach_hours * MICROS_PER_HOUR
        )
        deals = batch_df.groupBy("deal_id").agg(
            lookback_start.alias("since"),
            F.max("days").alias("days"),
            (F.max("events_so_far") > count("day")).alias("is_returning"),
        )
        prior_day = array_max(
            F.filter("days", lambda day: day < _to_epoch_day(col("since")))
        )
        return (
            deals.where("is_returning")
            .withColumn("first_day", prior_day)
            .selectExpr(
                "deal_id",
                "since",
                "filter(days, d -> first_day IS NULL OR d >= first_day) AS days",
            )
        )


def _to_epoch_day(micros: Column) -> Column:
    return floor(micros / (HOURS_PER_DAY * MICROS_PER_HOUR))


def _get_recent_events(log_df: DataFrame, deals: DataFrame) -> DataFrame:
    """Return each deal's events at or after `since`, plus the latest event before it.

    A batch retried after a crash appends its events to the log again, so they are deduplicated.
    """
    is_recent = unix_micros("event_timestamp") >= col("since")
    return first_per_key(
        salted_join(log_df, deals.select("deal_id", "since"), ["deal_id"], "inner"),
        key=["deal_id", when(is_recent, struct(*TOPIC_POSITION))],
        order=[desc(column) for column in EVENT_ORDER],
    ).drop("since")
