"""Time-in-stage metrics that extend the velocity mart: by vertical, and for ongoing visits."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    product,
    trunc,
    when,
)

from dealtrail.functions.clock import HOURS_PER_DAY, utc_date, elapsed_hours
from dealtrail.functions.numbers import integer_divide
from dealtrail.functions.stages import is_stage_boundary
from dealtrail.operators.quantiles import FREQUENCY_COLUMN, build_histogram, quantile
from dealtrail.plans.events import last_event, filter_valid_events
from dealtrail.plans.history import build_stage_visits
from dealtrail.plans.marts import is_bottleneck
from dealtrail.vocabulary import OPEN_STAGES, SLOW_THRESHOLD_FACTOR, UNFINISHED_STAGES


def compute_velocity_by_vertical(transitions: DataFrame) -> DataFrame:
    """Compute exact median and p90 days per month, vertical and stage, and flag bottlenecks."""
    group_cols = ["month_start", "deal_vertical"]
    visits_df = transitions.where(
        col("from_stage").isin(*UNFINISHED_STAGES)
    ).withColumns(
        {
            "month_start": trunc(utc_date("transitioned_at"), "month"),
            "stage": col("from_stage"),
        }
    )
    stage_stats_df = (
        build_histogram(visits_df, [*group_cols, "stage"], "hours_in_stage")
        .groupBy(*group_cols, "stage")
        .agg(
            F.sum(FREQUENCY_COLUMN).alias("visits"),
            quantile("hours_in_stage", 0.5).alias("median_hours"),
            quantile("hours_in_stage", 0.9).alias("p90_hours"),
        )
    )
    return stage_stats_df.select(
        *group_cols,
        "stage",
        "visits",
        (col("median_hours") / HOURS_PER_DAY).alias("median_days"),
        (col("p90_hours") / HOURS_PER_DAY).alias("p90_days"),
        is_bottleneck("median_hours", among=group_cols).alias("is_bottleneck"),
    )


def compute_open_deal_aging(
    events: DataFrame, transitions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute the time in the current stage for deals open at `cutoff`, and flag stalled deals."""
    completed_visits_df = transitions.withColumnRenamed("from_stage", "deal_stage")
    is_open = col("deal_stage").isin(*OPEN_STAGES)
    stage_medians_df = (
        build_histogram(
            completed_visits_df.where(is_open), ["deal_stage"], "hours_in_stage"
        )
        .groupBy("deal_stage")
        .agg(quantile("hours_in_stage", 0.5).alias("usual_hours"))
    )
    last_boundary_ts = F.max(when(is_stage_boundary(), col("event_timestamp")))
    open_deals_df = (
        filter_valid_events(events, before=cutoff)
        .groupBy("deal_id")
        .agg(
            last_event("new_stage", "deal_owner", "deal_value").alias("last"),
            coalesce(last_boundary_ts, F.min("event_timestamp")).alias("entered_at"),
        )
        .withColumn("deal_stage", col("last.new_stage"))
        .where(is_open)
    )
    hours_waiting = elapsed_hours("entered_at", lit(cutoff))
    # Safe to broadcast: `stage_medians_df` has one row per open stage.
    return open_deals_df.join(broadcast(stage_medians_df), "deal_stage", "left").select(
        "deal_id",
        "deal_stage",
        "last.deal_owner",
        "last.deal_value",
        "entered_at",
        hours_waiting.alias("hours_waiting"),
        "usual_hours",
        (hours_waiting > col("usual_hours") * SLOW_THRESHOLD_FACTOR)
        .eqNullSafe(True)
        .alias("is_stalled"),
    )


def compute_survival_curve(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute the Kaplan-Meier probability that a deal is still in a stage after N days.

    Visits still ongoing at `cutoff` are right-censored at their duration so far.
    """
    duration_hours = elapsed_hours("event_timestamp", coalesce("left_at", lit(cutoff)))
    durations_df = (
        build_stage_visits(filter_valid_events(events, before=cutoff))
        .groupBy(
            col("new_stage").alias("stage"),
            integer_divide(duration_hours, HOURS_PER_DAY).alias("days_in_stage"),
        )
        .agg(
            count("left_at").alias("exits"),
            count_if(isnull("left_at")).alias("unfinished"),
        )
    )
    stage_window = Window.partitionBy("stage")
    at_risk = F.sum(expr("exits + unfinished")).over(
        stage_window.orderBy(desc("days_in_stage"))
    )
    survival = product(expr("1 - exits / at_risk")).over(
        stage_window.orderBy("days_in_stage")
    )
    return durations_df.withColumn("at_risk", at_risk).select(
        "stage",
        "days_in_stage",
        "at_risk",
        "exits",
        "unfinished",
        survival.alias("survival"),
    )
