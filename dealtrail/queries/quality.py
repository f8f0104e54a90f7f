"""Data quality checks on the gold tables, and queries for the failing rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.jobs.gold import build_gold, check_gold
from dealtrail.plans import history, marts, quality
from dealtrail.plans.events import filter_arrived_before
from dealtrail.queries.shared import load_dimension
from dealtrail.sources import inputs
from dealtrail.sources.scratch import materialize
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import DIMENSION


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold tables that have checks, run all 29 checks and report failures per check."""
    warehouse = Warehouse.temporary(spark)
    build_gold(inputs.read_staged_events(spark, data_dir), warehouse, as_of=None)
    return check_gold(warehouse).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing required value in the deal versions and transitions."""
    events_df = inputs.read_staged_events(spark, data_dir)
    return quality.find_missing_values(
        history.build_deal_dimension(events_df), history.stage_transitions(events_df)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the gold tables, with counts."""
    events_df = inputs.read_staged_events(spark, data_dir)
    dimension_df, transitions_df = history.build_dimension_and_transitions(events_df)
    dimension_df = materialize(
        dimension_df.drop("deal_name", "deal_vertical", "valid_from", "valid_to")
    )
    models = {
        DIMENSION: dimension_df,
        **marts.all_marts(events_df, dimension_df, transitions_df),
    }
    return quality.find_duplicate_keys(models)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage names in the gold tables that are not accepted values, with counts."""
    events_df = inputs.read_staged_events(spark, data_dir)
    # Only stage names are checked, so there is no need to compute transition durations.
    return quality.find_invalid_stages(
        history.build_deal_dimension(events_df),
        history.extract_stage_changes(events_df),
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal versions with a non-positive amount."""
    return quality.find_non_positive_amounts(load_dimension(spark, data_dir))


def check_one_current_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals that do not have exactly one current version."""
    return quality.find_current_row_violations(load_dimension(spark, data_dir))


def lost_without_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals that are currently Lost but have no recorded transition to Lost."""
    events_df = inputs.read_staged_events(spark, data_dir)
    lost_df = materialize(
        quality.filter_lost_versions(history.build_deal_dimension(events_df))
    )
    return quality.find_missing_loss_transitions(
        lost_df, history.extract_stage_changes(events_df)
    )


def orphan_transitions(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 4, 24, tzinfo=UTC),
) -> DataFrame:
    """Return transitions whose deal is missing from a dimension last built at `built_at`.

    That dimension would contain exactly the deals in the events that had arrived by then, so the
    check uses those events instead of building it.
    """
    events_df = inputs.read_staged_events(spark, data_dir)
    return quality.find_orphan_transitions(
        history.extract_stage_changes(events_df),
        filter_arrived_before(events_df, built_at),
    )


def check_funnel_never_grows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel stages whose next stage has more deals, overall and per vertical."""
    return quality.find_funnel_increases(inputs.read_staged_events(spark, data_dir))


def check_value_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owners whose won, lost and open values do not sum to their total."""
    return quality.find_owner_total_mismatches(
        marts.rep_performance(load_dimension(spark, data_dir))
    )


def stage_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that break a deal's stage sequence, suggesting missing or duplicate events."""
    return quality.find_stage_sequence_breaks(
        inputs.read_staged_events(spark, data_dir)
    )
