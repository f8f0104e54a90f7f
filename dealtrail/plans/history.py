"""Deal history: the SCD Type 2 dimension, the transition fact table and the daily snapshot."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, lit, md5, struct

from dealtrail.functions.clock import utc_date, format_local_timestamp, elapsed_hours
from dealtrail.functions.numbers import row_count
from dealtrail.functions.stages import is_stage_boundary, is_move
from dealtrail.operators.days import (
    SPAN_COLUMNS,
    find_changed_days,
    with_day_spans,
    fill_missing_days,
    explode_span_days,
    explode_selected_days,
)
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.skew import RowCounts, find_split_points_by_subset
from dealtrail.operators.timeline import (
    TimelineFactory,
    Timeline,
    following,
    last_known,
    previous,
)
from dealtrail.operators.versioning import build_versions, non_null_value_changed
from dealtrail.plans.events import build_deal_timeline, filter_valid_events
from dealtrail.schemas import EVENT_ORDER, TOPIC_POSITION
from dealtrail.vocabulary import UNFINISHED_STAGES

# Tracked deal attributes. A change in any of these creates a new version.
DEAL_STATE_COLUMNS = (
    "deal_owner",
    "deal_name",
    "deal_value",
    "deal_stage",
    "deal_vertical",
)
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")
DIMENSION_COLUMNS = (
    "deal_surrogate_key",
    "deal_id",
    *DEAL_STATE_COLUMNS,
    *VALIDITY_COLUMNS,
)


def select_deal_states(events: DataFrame) -> DataFrame:
    """Select the deal ID, ordering columns and new deal state from each event."""
    renamed = events.withColumnRenamed("new_stage", "deal_stage")
    return renamed.select("deal_id", *EVENT_ORDER, *DEAL_STATE_COLUMNS)


def build_numbered_versions(
    events: DataFrame, timeline_factory: TimelineFactory = Timeline.of
) -> DataFrame:
    """Build the rows of `build_deal_dimension` with a per-deal `version_number`."""

    def is_new_version(previous_values: Mapping[str, Column]) -> Column:
        return previous_values["deal_stage"].isNull() | non_null_value_changed(
            previous_values
        )

    states = select_deal_states(events)
    versions = build_versions(
        states,
        ["deal_id"],
        EVENT_ORDER,
        DEAL_STATE_COLUMNS,
        is_new_version,
        timeline_factory,
    )
    hash_input = concat(
        "deal_id",
        lit("-"),
        format_local_timestamp("valid_from"),
        col("version_number").cast("string"),
    )
    keyed_versions = versions.withColumn("deal_surrogate_key", md5(hash_input))
    return keyed_versions.select(*DIMENSION_COLUMNS, "version_number")


def build_deal_dimension(events: DataFrame) -> DataFrame:
    """Build one row per deal version, with its validity interval and surrogate key.

    No events are filtered out, and those with a null deal ID are grouped as one deal. A null value
    means "not sent" rather than a change, but any event after a null stage creates a new version.
    Versions without a timestamp are never closed, so a deal can have several current rows; a data
    quality check reports this.
    """
    return build_numbered_versions(select_deal_states(events)).drop("version_number")


def build_strict_deal_dimension(events: DataFrame) -> DataFrame:
    """Build the dimension from valid events only, also versioning changes to or from null.

    Each deal's intervals have no gaps or overlaps, and exactly one is current.
    """
    versions = build_versions(
        select_deal_states(filter_valid_events(events)),
        ["deal_id"],
        EVENT_ORDER,
        DEAL_STATE_COLUMNS,
    )
    return versions.select(
        "deal_id", "version_number", *DEAL_STATE_COLUMNS, *VALIDITY_COLUMNS
    )


def filter_current_versions(dimension: DataFrame) -> DataFrame:
    return dimension.where("is_current")


def current_deals(dimension: DataFrame) -> DataFrame:
    """Return current versions with a non-null `deal_id` and `valid_from`, at most one per deal."""
    return filter_current_versions(dimension).where(
        "deal_id IS NOT NULL AND valid_from IS NOT NULL"
    )


def extract_stage_changes(events: DataFrame) -> DataFrame:
    """Return stage change events with transition column names, without computing durations."""
    return events.where(is_move()).withColumnsRenamed(
        {
            "old_stage": "from_stage",
            "new_stage": "to_stage",
            "event_timestamp": "transitioned_at",
        }
    )


def stage_transitions(events: DataFrame) -> DataFrame:
    """Return one row per stage exit, with the whole hours the deal spent in that stage.

    A creation event marks the first stage's entry time but produces no row. Amount and owner
    changes do not reset the entry time.
    """
    return build_transitions_with_offsets(events).drop(*TOPIC_POSITION)


def build_transitions_with_offsets(
    events: DataFrame, timeline_factory: TimelineFactory = Timeline.of
) -> DataFrame:
    """Build the rows of `stage_transitions` with the Kafka topic position that identifies each."""
    boundaries = timeline_factory(
        events.where(is_stage_boundary()), ["deal_id"], EVENT_ORDER
    )
    return extract_stage_changes(
        boundaries.measure(entered_at=previous("event_timestamp")).rows
    ).select(
        "deal_id",
        "deal_owner",
        "deal_name",
        "deal_value",
        "deal_vertical",
        "from_stage",
        "to_stage",
        "transitioned_at",
        elapsed_hours("entered_at", "transitioned_at").alias("hours_in_stage"),
        *TOPIC_POSITION,
    )


def build_timeline_factories(
    events: DataFrame, row_counts: RowCounts | None = None
) -> list[TimelineFactory]:
    """Build timeline factories for versions and transitions from a single split point search."""
    subset_filters = [lit(True), is_stage_boundary()]
    splits_by_subset = find_split_points_by_subset(
        events, ["deal_id"], EVENT_ORDER, subset_filters, row_counts
    )
    return [partial(Timeline.cut_at, split_points) for split_points in splits_by_subset]


def build_dimension_and_transitions(
    events: DataFrame, row_counts: RowCounts | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build the deal dimension and stage transitions, detecting hot keys once for both."""
    version_factory, transition_factory = build_timeline_factories(events, row_counts)
    return (
        build_numbered_versions(events, version_factory).drop("version_number"),
        build_transitions_with_offsets(events, transition_factory).drop(
            *TOPIC_POSITION
        ),
    )


def build_stage_visits(events: DataFrame) -> DataFrame:
    """Return events that enter an unfinished stage, with the exit time `left_at`, if any."""
    boundaries = build_deal_timeline(
        filter_valid_events(events).where(is_stage_boundary())
    )
    visits = boundaries.measure(left_at=following("event_timestamp")).rows
    return visits.where(col("new_stage").isin(*UNFINISHED_STAGES))


def build_snapshot_intervals(dimension: DataFrame, as_of: date) -> DataFrame:
    """Build a compact daily snapshot: one row per deal state, with its first and last day."""
    return with_day_spans(dimension, as_of).select(
        "deal_id", *DEAL_STATE_COLUMNS, *SPAN_COLUMNS
    )


def build_daily_snapshot(
    dimension: DataFrame, as_of: date, since: date | None = None
) -> DataFrame:
    """Build each deal's state at the end of every UTC day up to `as_of`, including finished deals.

    The output has one row per deal per day, so use `since` to skip days that are not needed.
    """
    daily_states = explode_span_days(
        with_day_spans(dimension, as_of, since), "snapshot_date"
    )
    return daily_states.select("snapshot_date", "deal_id", *DEAL_STATE_COLUMNS)


def diff_snapshots(old_intervals: DataFrame, new_intervals: DataFrame) -> DataFrame:
    """Count the deals added, removed or modified on each day where two snapshots differ."""
    changes = find_changed_days(
        old_intervals, new_intervals, "deal_id", DEAL_STATE_COLUMNS
    )
    return changes.selectExpr("day AS snapshot_date", "entities AS changed_deals")


def get_versions_as_of_dates(dimension: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the version of each deal in effect at the end of each given date."""
    dates = sorted(set(dates))
    intervals = with_day_spans(dimension, max(dates, default=date.max))
    return explode_selected_days(intervals, dates, "report_date").select(
        "report_date",
        "deal_surrogate_key",
        "deal_id",
        *DEAL_STATE_COLUMNS,
        "valid_from",
    )


def build_activity_calendar(dimension: DataFrame, as_of: date) -> DataFrame:
    """Build one row of activity counts per day, from the first version up to `as_of`."""
    version_starts = dimension.select(
        "deal_id", utc_date("valid_from").alias("calendar_date")
    )
    # Both windows process at most one row per calendar day in each partition.
    deal_days = (
        version_starts.where(col("calendar_date") <= as_of)
        .groupBy("deal_id", "calendar_date")
        .agg(row_count().alias("versions"))
        .withColumn(
            "first_date", F.min("calendar_date").over(Window.partitionBy("deal_id"))
        )
    )
    daily_counts = deal_days.groupBy("calendar_date").agg(
        F.sum("versions").alias("versions_started"),
        count("deal_id").alias("deals_changed"),
        count_if(expr("deal_id IS NOT NULL AND calendar_date = first_date")).alias(
            "deals_started"
        ),
    )
    calendar = fill_missing_days(
        daily_counts, "calendar_date", as_of, flows=daily_counts.columns[1:]
    )
    cumulative_deals = F.sum("deals_started").over(Window.orderBy("calendar_date"))
    return calendar.withColumn("deals_to_date", cumulative_deals)


def join_transition_version_keys(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """As-of join each transition to the stored versions in effect at and just before its time.

    A range join would pair every transition of a deal with every version. Instead, both are
    unioned into one timeline with each version included twice, sorted before and after any
    transitions at its start time. Each transition then takes the nearest preceding copy of
    each kind.
    """
    effective_versions = dimension.where(
        "deal_id IS NOT NULL AND valid_from IS NOT NULL AND NOT valid_from <=> valid_to"
    )

    def build_version_rows(sort_order: int, payload: Column) -> DataFrame:
        start_time = col("valid_from").alias("transitioned_at")
        return effective_versions.select(
            "deal_id", start_time, lit(sort_order).alias("turn"), payload
        )

    transitions = events.where(is_move()).selectExpr(
        *TOPIC_POSITION, "deal_id", "event_timestamp AS transitioned_at", "0 AS turn"
    )
    leading_rows = build_version_rows(-1, col("deal_surrogate_key").alias("ahead"))
    trailing_rows = build_version_rows(
        1, struct("deal_surrogate_key", "deal_owner", "deal_value").alias("behind")
    )
    timeline = Timeline.of(
        union_by_name([transitions, leading_rows, trailing_rows]),
        ["deal_id"],
        ["transitioned_at", "turn", *TOPIC_POSITION],
    )
    forward_filled = timeline.measure(
        in_force=last_known("ahead"), prior=last_known("behind")
    )
    return forward_filled.rows.where("turn = 0").selectExpr(
        *TOPIC_POSITION,
        "deal_id",
        "transitioned_at",
        "in_force AS deal_surrogate_key",
        "prior.deal_surrogate_key AS prior_surrogate_key",
        "prior.deal_owner AS prior_owner",
        "prior.deal_value AS prior_value",
    )
