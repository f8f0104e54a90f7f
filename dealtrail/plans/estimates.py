"""Cheaper, approximate versions of the marts, computed from bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from dealtrail.functions.clock import utc_date
from dealtrail.functions.numbers import row_count
from dealtrail.functions.stages import is_transition_to
from dealtrail.plans.events import filter_valid_events
from dealtrail.vocabulary import FUNNEL_STAGES

# HyperLogLog sketches of 2^14 registers take 16 KB and have a standard error of about 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of 1 / QUANTILE_ACCURACY within each group.
QUANTILE_ACCURACY = 2_000

DWELL_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
ACTIVITY_PERIODS = (1, 7, 30)


def estimate_funnel(events: DataFrame) -> DataFrame:
    """Estimate the distinct deals that reached each funnel stage, per vertical and overall.

    Each event is added to one sketch. The first stage and overall rows are unions of the sketches.
    """
    first_stage, *later_stages = FUNNEL_STAGES
    sketches_df = (
        events.where("deal_id IS NOT NULL")
        .groupBy(
            "deal_vertical",
            when(is_transition_to(*later_stages), col("new_stage")).alias("reached"),
        )
        .agg(row_count().alias("events"), _deal_sketch().alias("deals"))
        .withColumn("stage", explode(array_compact(array(lit(first_stage), "reached"))))
    )
    grouping_sets = [["deal_vertical", "stage"], ["stage"]]
    estimates_df = sketches_df.groupingSets(
        grouping_sets, "deal_vertical", "stage"
    ).agg(
        (grouping("deal_vertical") == 1).alias("is_overall"),
        F.sum("events").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("deals")).alias("approx_deals"),
    )
    return estimates_df.select(
        "is_overall", "deal_vertical", "stage", "event_count", "approx_deals"
    )


def estimate_dwell_quantiles(transitions: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of hours in stage, per stage and vertical."""
    probabilities = list(DWELL_QUANTILES.values())
    quantiles = percentile_approx("hours_in_stage", probabilities, QUANTILE_ACCURACY)
    return (
        transitions.where("hours_in_stage IS NOT NULL")
        .groupBy(col("from_stage").alias("stage"), "deal_vertical")
        .agg(
            row_count().alias("visits"),
            *(quantiles[i].alias(name) for i, name in enumerate(DWELL_QUANTILES)),
        )
    )


def daily_activity_sketches(events: DataFrame) -> DataFrame:
    """Return one row per UTC day with its event count and an HLL sketch of its active deals."""
    events_by_day = filter_valid_events(events).groupBy(
        utc_date("event_timestamp").alias("activity_date")
    )
    return events_by_day.agg(
        row_count().alias("event_count"), _deal_sketch().alias("deals")
    )


def estimate_active_deals(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct active deals per day and trailing window, using only the daily sketches."""
    day_offset = col("age")
    exploded_df = daily_sketches.select(
        "*", explode(sequence(lit(0), lit(max(ACTIVITY_PERIODS) - 1))).alias("age")
    )
    rolling_df = exploded_df.groupBy(
        date_add("activity_date", day_offset).alias("activity_date")
    ).agg(
        F.sum(when(day_offset == 0, col("event_count"))).alias("event_count"),
        *(
            hll_sketch_estimate(
                hll_union_agg(when(day_offset < days, col("deals")))
            ).alias(f"deals_{days}d")
            for days in ACTIVITY_PERIODS
        ),
    )
    return rolling_df.where("event_count IS NOT NULL")


def _deal_sketch() -> Column:
    """Aggregate deal ids into an HLL sketch, hashing them first as it would skip empty strings."""
    return hll_sketch_agg(xxhash64("deal_id"), SKETCH_BITS)
