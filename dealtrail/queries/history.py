"""Deal history: SCD Type 2 versions, stage transitions and daily snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from dealtrail.functions.clock import utc_midnight, elapsed_hours_ntz
from dealtrail.functions.numbers import sum_money, row_count, sum_or_zero
from dealtrail.jobs.incremental import IncrementalSnapshot
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.versioning import build_versions
from dealtrail.plans import history
from dealtrail.plans.events import filter_arrived_before
from dealtrail.queries import AS_OF
from dealtrail.queries.shared import (
    load_dimension,
    write_and_read_back,
    load_transitions,
)
from dealtrail.sources import inputs
from dealtrail.sources.frames import create_literal_df
from dealtrail.sources.scratch import materialize, create_scratch_dir
from dealtrail.tables import DIMENSION, SNAPSHOT, TRANSITIONS


def dim_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 dimension: deal versions with validity intervals and surrogate keys."""
    return write_and_read_back(DIMENSION, load_dimension(spark, data_dir))


def dim_deals_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stricter dimension from valid events, using null-safe change detection."""
    return history.build_strict_deal_dimension(
        inputs.read_staged_events(spark, data_dir)
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transition fact table: one row per stage exit, with the hours spent in stage."""
    return write_and_read_back(TRANSITIONS, load_transitions(spark, data_dir))


def daily_deal_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write each deal's end-of-day state for every day up to `as_of`."""
    return write_and_read_back(
        SNAPSHOT, history.build_daily_snapshot(load_dimension(spark, data_dir), as_of)
    )


def versions_on_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's state as of each report date, without building the daily snapshot."""
    report_dates = inputs.read_report_dates(spark, data_dir)
    return history.get_versions_as_of_dates(
        load_dimension(spark, data_dir), report_dates
    )


def daily_activity_calendar(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count new versions and new deals for every day from the first deal up to `as_of`."""
    return history.build_activity_calendar(load_dimension(spark, data_dir), as_of)


def transition_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transition to the keys of the versions valid at and just before its timestamp."""
    events_df = inputs.read_staged_events(spark, data_dir)
    dimension_df = history.build_deal_dimension(events_df).drop(
        "deal_name", "deal_stage", "deal_vertical"
    )
    return history.join_transition_version_keys(events_df, materialize(dimension_df))


def snapshot_incremental_update(
    spark: SparkSession,
    data_dir: str,
    built_as_of: date = date(2024, 3, 31),
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the snapshot as known on `built_as_of`, update it incrementally and compare by date."""
    events_df = inputs.read_staged_events(spark, data_dir)
    initial_events_df = filter_arrived_before(
        events_df, utc_midnight(built_as_of + timedelta(days=1))
    )
    snapshot = IncrementalSnapshot(create_scratch_dir(spark))
    snapshot.update(history.build_deal_dimension(initial_events_df), built_as_of)
    before_df = (
        snapshot.read().groupBy("snapshot_date").agg(row_count().alias("rows_before"))
    )

    changes_by_date = snapshot.update(history.build_deal_dimension(events_df), as_of)
    changes_df = create_literal_df(
        spark, changes_by_date.items(), "snapshot_date date, changed_deals bigint"
    )
    after_df = (
        snapshot.read()
        .groupBy("snapshot_date")
        .agg(
            row_count().alias("rows_after"),
            sum_money("deal_value").alias("value_after"),
        )
    )
    count_names = ("rows_before", "rows_after", "changed_deals")
    count_exprs = [sum_or_zero(name).alias(name) for name in count_names]
    grouped_by_date = union_by_name([before_df, changes_df, after_df]).groupBy(
        "snapshot_date"
    )
    return grouped_by_date.agg(
        *count_exprs, sum_money("value_after").alias("value_after")
    )


def entity_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply SCD Type 2 versioning to user activity: one version per run of the same event type."""
    activity_df = materialize(
        inputs.read_user_activity(spark, data_dir).dropna().distinct()
    )
    versions_df = build_versions(
        activity_df,
        key=["user_id"],
        order=["ts", "event_id", "event_type"],
        tracked=["event_type"],
    )
    return versions_df.withColumnRenamed("event_type", "user_state").select(
        "user_id",
        "version_number",
        "user_state",
        "valid_from",
        "valid_to",
        elapsed_hours_ntz("valid_from", "valid_to").alias("hours_in_state"),
        "is_current",
    )
