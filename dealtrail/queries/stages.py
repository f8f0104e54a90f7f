"""Queries on stage transitions and time in stage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.plans import dwell, history, stage_flow
from dealtrail.queries import CUTOFF
from dealtrail.queries.shared import load_transitions
from dealtrail.sources import inputs


def deal_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per deal: first entry into each stage, time to win and stage regressions."""
    return stage_flow.compute_milestones(inputs.read_staged_events(spark, data_dir))


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel conversion by vertical and creation week."""
    return stage_flow.compute_cohort_funnel(inputs.read_staged_events(spark, data_dir))


def stage_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stage transition matrix, showing skips, renegotiations and lost value."""
    return stage_flow.compute_transition_matrix(
        inputs.read_staged_events(spark, data_dir)
    )


def deal_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage paths that deals follow, with each path's frequency and duration."""
    return stage_flow.compute_stage_paths(inputs.read_staged_events(spark, data_dir))


def velocity_by_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bottleneck stages by vertical and month, with exact median and p90 days in stage."""
    return dwell.compute_velocity_by_vertical(load_transitions(spark, data_dir))


def open_deal_aging(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute each open deal's time in its current stage and flag stalled deals."""
    events_df = inputs.read_staged_events(spark, data_dir)
    return dwell.compute_open_deal_aging(
        events_df, history.stage_transitions(events_df), cutoff
    )


def stage_survival_curve(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate the probability that a deal is still in a stage after N days, including open visits."""
    return dwell.compute_survival_curve(
        inputs.read_staged_events(spark, data_dir), cutoff
    )
