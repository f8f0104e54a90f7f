"""Data marts: conversion funnel, stage velocity, owner performance and revenue forecast."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from dealtrail.functions.clock import HOURS_PER_DAY
from dealtrail.functions.numbers import rounded_ratio, row_count, round_to_cents
from dealtrail.functions.stages import is_transition_to, stage_rank, win_probability
from dealtrail.operators.quantiles import FREQUENCY_COLUMN, quantile
from dealtrail.plans.history import DEAL_STATE_COLUMNS, filter_current_versions
from dealtrail.tables import FORECAST, FUNNEL, REPS, VELOCITY
from dealtrail.vocabulary import (
    FUNNEL_STAGES,
    LOST,
    OPEN_STAGES,
    SLOW_THRESHOLD_FACTOR,
    WIN_PROBABILITIES,
    WON_STAGES,
)

# Sort order for non-funnel stages in the velocity mart.
UNKNOWN_STAGE_ORDER = 99

_PERCENT_TYPE = "decimal(27,2)"


def conversion_funnel(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the deals reaching each stage and the conversion to the next, overall or per group.

    Every deal counts as having entered the first stage. Stages that no event reached are omitted,
    and the preceding stage's conversion rate uses the next stage that was reached.
    """
    first_stage, *later_stages = FUNNEL_STAGES
    deals = events.groupBy(*group_cols, "deal_id").agg(
        *(bool_or(is_transition_to(stage)).alias(stage) for stage in later_stages)
    )
    count_aggs = {first_stage: count("deal_id")} | {
        stage: when(bool_or(stage), count(when(col(stage), col("deal_id"))))
        for stage in later_stages
    }
    stage_counts = deals.groupBy(*group_cols).agg(
        *(expr.alias(stage) for stage, expr in count_aggs.items())
    )
    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            lit(rank).alias("stage_order"),
            col(stage).alias("deal_entered"),
            coalesce(*FUNNEL_STAGES[rank:], lit(None).cast("bigint")).alias(
                "next_stage_entered"
            ),
        )
        for rank, stage in enumerate(FUNNEL_STAGES, start=1)
    ]
    conversion_rate = rounded_ratio(
        col("next_stage_entered") * 100, col("deal_entered")
    )
    funnel = stage_counts.select(*group_cols, inline(array(*stage_structs))).where(
        "deal_entered IS NOT NULL"
    )
    return funnel.withColumn("conversion_rate", conversion_rate.cast(_PERCENT_TYPE))


def stage_velocity(
    transitions: DataFrame, factor: float = SLOW_THRESHOLD_FACTOR
) -> DataFrame:
    """Summarize the days spent in each stage for completed visits and flag bottlenecks.

    A single scan yields both the distinct deals and a histogram of hours per stage, so the exact
    median does not require shuffling all of a stage's rows to one partition.
    """
    visits = transitions.selectExpr(
        "from_stage AS stage", "deal_id", "hours_in_stage AS hours"
    )
    frequencies = visits.groupingSets(
        [["stage", "deal_id"], ["stage", "hours"]], *visits.columns
    ).agg(row_count().alias(FREQUENCY_COLUMN))
    hours = col("hours")
    frequency = col(FREQUENCY_COLUMN)
    stage_stats = frequencies.groupBy("stage").agg(
        count("deal_id").alias("deal_count"),
        F.sum(hours * frequency).alias("total_hours"),
        F.sum(when(hours.isNotNull(), frequency)).alias("timed_visits"),
        quantile("hours", 0.5).alias("median_hours"),
        F.min(hours).alias("min_hours"),
        F.max(hours).alias("max_hours"),
    )

    def hours_to_days(hours_col: str, visit_count: Column | int = 1) -> Column:
        divisor = lit(visit_count * HOURS_PER_DAY)
        return rounded_ratio(col(hours_col), divisor).cast("double")

    return stage_stats.select(
        "stage",
        coalesce(stage_rank("stage"), lit(UNKNOWN_STAGE_ORDER)).alias("stage_order"),
        "deal_count",
        hours_to_days("total_hours", col("timed_visits")).alias("avg_days"),
        hours_to_days("median_hours").alias("median_days"),
        hours_to_days("min_hours").alias("min_days"),
        hours_to_days("max_hours").alias("max_days"),
        is_bottleneck("median_hours", factor=factor).alias("is_bottleneck"),
    )


def is_bottleneck(
    median_col: str, among: Sequence[str] = (), factor: float = SLOW_THRESHOLD_FACTOR
) -> Column:
    """Check whether a stage's median exceeds `factor` times the mean of the medians in its group.

    Expects one row per stage in each group. Multiplying instead of dividing prevents rounding
    error from flagging a median that is exactly at the threshold.
    """
    group_window = Window.partitionBy(*among)
    return (
        col(median_col) * count(median_col).over(group_window)
        > F.sum(median_col).over(group_window) * factor
    )


def rep_performance(dimension: DataFrame) -> DataFrame:
    """Aggregate deals, wins and value per owner, attributing each deal to its current owner.

    The win rate denominator includes open deals, and the average value covers won deals only.
    """
    stage = col("deal_stage")
    amount = col("deal_value")
    is_won = stage.isin(*WON_STAGES)
    value_by_status = {
        "won_value": when(is_won, amount).otherwise(0),
        "lost_value": when(stage == LOST, amount).otherwise(0),
        "open_value": when(stage.isin(*OPEN_STAGES), amount).otherwise(0),
    }
    # Pre-aggregate per deal to avoid two distinct counts.
    deals = (
        filter_current_versions(dimension)
        .groupBy("deal_owner", "deal_id")
        .agg(
            bool_or(is_won).alias("is_won"),
            count(when(is_won, amount)).alias("won_amounts"),
            F.sum(amount).alias("total_value"),
            *(F.sum(expr).alias(name) for name, expr in value_by_status.items()),
        )
    )
    total_deals = count("deal_id")
    won_deals = count(when(col("is_won"), col("deal_id")))
    avg_won_value = rounded_ratio(F.sum("won_value"), F.sum("won_amounts"))
    return deals.groupBy("deal_owner").agg(
        total_deals.alias("total_deals"),
        won_deals.alias("won_deals"),
        rounded_ratio(won_deals * 100, total_deals)
        .cast(_PERCENT_TYPE)
        .alias("win_rate"),
        F.sum("total_value").cast("decimal(20,2)").alias("total_value"),
        *(F.sum(name).cast("decimal(22,2)").alias(name) for name in value_by_status),
        coalesce(avg_won_value, lit(0)).cast("decimal(12,2)").alias("avg_deal_value"),
    )


def compute_deal_weights(
    dimension: DataFrame, probabilities: Mapping[str, Decimal] = WIN_PROBABILITIES
) -> DataFrame:
    """Compute unrounded weighted values for current versions, excluding null and lost stages."""
    probability = win_probability("deal_stage", probabilities)
    return _filter_current_not_lost(dimension).select(
        "deal_id",
        *DEAL_STATE_COLUMNS,
        "valid_from",
        probability.alias("win_probability"),
        (col("deal_value") * probability).alias("weighted_value"),
    )


def revenue_forecast(
    dimension: DataFrame, probabilities: Mapping[str, Decimal] = WIN_PROBABILITIES
) -> DataFrame:
    """Compute the probability-weighted deal value by current stage, rounding once per stage."""
    stage_totals = (
        _filter_current_not_lost(dimension)
        .groupBy("deal_stage")
        .agg(
            count_distinct("deal_id").alias("deal_count"),
            F.sum("deal_value").alias("total_value"),
        )
    )
    probability = win_probability("deal_stage", probabilities)
    return stage_totals.select(
        "deal_stage",
        stage_rank("deal_stage").alias("stage_order"),
        "deal_count",
        "total_value",
        probability.alias("win_probability"),
        round_to_cents(col("total_value") * probability, "decimal(32,2)").alias(
            "weighted_value"
        ),
    )


def all_marts(
    events: DataFrame, dimension: DataFrame, transitions: DataFrame
) -> dict[str, DataFrame]:
    """Return the four marts keyed by name. `dimension` only needs to contain current versions."""
    return {
        FUNNEL: conversion_funnel(events),
        VELOCITY: stage_velocity(transitions),
        REPS: rep_performance(dimension),
        FORECAST: revenue_forecast(dimension),
    }


def _filter_current_not_lost(dimension: DataFrame) -> DataFrame:
    return filter_current_versions(dimension).where(col("deal_stage") != LOST)
