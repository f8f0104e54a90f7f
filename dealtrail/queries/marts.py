"""Queries for the four data marts and the full gold build."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealtrail.functions.clock import utc_date
from dealtrail.jobs.gold import audit_drift, build_gold, compute_control_totals
from dealtrail.plans import marts
from dealtrail.queries import AS_OF
from dealtrail.queries.shared import (
    load_dimension,
    write_and_read_back,
    load_transitions,
)
from dealtrail.sources import inputs
from dealtrail.sources.warehouse import Warehouse
from dealtrail.tables import FORECAST, FUNNEL, REPS, VELOCITY


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the funnel mart: deals that ever reached each stage, and conversion to the next."""
    return write_and_read_back(
        FUNNEL, marts.conversion_funnel(inputs.read_staged_events(spark, data_dir))
    )


def stage_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the velocity mart: days spent in each stage, with bottlenecks flagged."""
    return write_and_read_back(
        VELOCITY, marts.stage_velocity(load_transitions(spark, data_dir))
    )


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the owner mart: deal and win counts and won, lost and open value per current owner."""
    return write_and_read_back(
        REPS, marts.rep_performance(load_dimension(spark, data_dir))
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast mart: probability-weighted deal value by current stage."""
    return write_and_read_back(
        FORECAST, marts.revenue_forecast(load_dimension(spark, data_dir))
    )


def current_deal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal-level forecast detail: each deal that is not lost, with its win probability."""
    return marts.compute_deal_weights(load_dimension(spark, data_dir))


def gold_build(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write all seven gold tables in one run and return their control totals."""
    events_df = inputs.read_staged_events(spark, data_dir)
    return compute_control_totals(
        build_gold(events_df, Warehouse.temporary(spark), as_of)
    )


def gold_drift_audit(
    spark: SparkSession,
    data_dir: str,
    missed_date: date = date(2024, 4, 15),
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the keys where gold tables missing one day's arrivals differ from a full rebuild."""
    events_df = inputs.read_staged_events(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_gold(
        events_df.where(utc_date("_kafka_timestamp") != missed_date), warehouse, as_of
    )
    return audit_drift(events_df, warehouse, as_of)
