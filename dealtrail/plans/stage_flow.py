"""Stage progression analytics: milestones, cohort funnels, stage paths and transition matrix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    bool_or,
    col,
    count_distinct,
    count_if,
    get,
    lit,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from dealtrail.functions.clock import (
    MICROS_PER_HOUR,
    elapsed_micros,
    utc_date,
    elapsed_hours,
)
from dealtrail.functions.numbers import sum_money, row_count
from dealtrail.functions.stages import (
    is_stage_boundary,
    is_creation,
    is_move,
    is_transition_to,
    stage_rank,
)
from dealtrail.operators.quantiles import FREQUENCY_COLUMN, quantile
from dealtrail.operators.timeline import Timeline, min_before
from dealtrail.plans.events import first_event, last_event, filter_valid_events
from dealtrail.schemas import TOPIC_POSITION
from dealtrail.vocabulary import ALL_STAGES, LOST, WON

# A quick win is a deal won within 14 days of its creation.
QUICK_WIN_HOURS = 336

_LATER_STAGES = ALL_STAGES[1:]


def compute_milestones(events_df: DataFrame) -> DataFrame:
    """Return each deal's first entry time per stage, hours to win and backward transition count."""

    def min_timestamp_where(condition: Column) -> Column:
        return F.min(when(condition, col("event_timestamp")))

    created_at = min_timestamp_where(is_creation())
    won_at = min_timestamp_where(is_transition_to(WON))
    is_backward = is_move() & (stage_rank("new_stage") < stage_rank("old_stage"))
    return (
        filter_valid_events(events_df)
        .groupBy("deal_id")
        .agg(
            row_count().alias("event_count"),
            created_at.alias("created_at"),
            *(
                min_timestamp_where(is_transition_to(stage)).alias(
                    f"{stage.lower()}_at"
                )
                for stage in _LATER_STAGES
            ),
            when(won_at >= created_at, elapsed_hours(created_at, won_at)).alias(
                "hours_to_win"
            ),
            count_if(is_backward).alias("backward_moves"),
        )
    )


def compute_cohort_funnel(events_df: DataFrame) -> DataFrame:
    """Compute the funnel by vertical and UTC creation week. Deals need a creation event to count."""
    # Sort creations before transitions with the same timestamp, so that zero-duration wins count.
    boundaries_df = (
        filter_valid_events(events_df)
        .where(is_stage_boundary())
        .withColumn("is_move", is_move())
    )
    timeline = Timeline.of(
        boundaries_df, ["deal_id"], ["event_timestamp", "is_move", *TOPIC_POSITION]
    )
    with_created_at = timeline.measure(
        created_at=min_before(when(is_creation(), col("event_timestamp")))
    )
    is_within_cutoff = (
        elapsed_micros("created_at", "event_timestamp")
        <= QUICK_WIN_HOURS * MICROS_PER_HOUR
    )
    outcomes = {
        f"{stage.lower()}_deals": is_transition_to(stage) for stage in _LATER_STAGES
    }
    outcomes["won_within_14_days"] = is_transition_to(WON) & is_within_cutoff
    deals_df = with_created_at.rows.groupBy("deal_id").agg(
        first_event("deal_vertical", where=is_creation()).alias("creation"),
        *(bool_or(condition).alias(name) for name, condition in outcomes.items()),
    )
    cohort_week = trunc(utc_date("creation.event_timestamp"), "week")
    return (
        deals_df.where("creation IS NOT NULL")
        .groupBy(cohort_week.alias("cohort_week"), "creation.deal_vertical")
        .agg(
            row_count().alias("deal_count"),
            *(count_if(name).alias(name) for name in outcomes),
        )
        .withColumn("win_share", col("won_deals") / col("deal_count"))
    )


def compute_transition_matrix(events_df: DataFrame) -> DataFrame:
    """Aggregate transitions by stage pair to show skips, backward transitions and lost value."""
    rank_delta = stage_rank("new_stage") - stage_rank("old_stage")
    transition_type = (
        when(col("new_stage") == LOST, "lost")
        .when(rank_delta == 1, "forward")
        .when(rank_delta > 1, "skip")
        .when(rank_delta < 0, "backward")
        .when(rank_delta == 0, "same")
        .otherwise("other")
    )
    matrix_df = (
        events_df.where(is_move())
        .groupBy("old_stage", "new_stage")
        .agg(
            transition_type.alias("move_kind"),
            row_count().alias("moves"),
            count_distinct("deal_id").alias("deal_count"),
            sum_money("deal_value").alias("moved_value"),
        )
        .withColumnsRenamed({"old_stage": "from_stage", "new_stage": "to_stage"})
    )
    total_exits = F.sum("moves").over(Window.partitionBy("from_stage"))
    return matrix_df.withColumn("exit_share", col("moves") / total_exits)


def compute_stage_paths(events_df: DataFrame) -> DataFrame:
    """Compute the frequency and median duration of each stage path, in first-visit order.

    Only a deal's first and last event per stage are needed: a deal has looped if and only if its
    last event in some stage comes after its first event in the next stage of its path.
    """

    def build_stage_span(stage: str) -> Column:
        is_in_stage = col("new_stage") == stage
        return struct(
            first_event(where=is_in_stage).alias("first"),
            last_event(where=is_in_stage).alias("last"),
            lit(stage).alias("stage"),
        )

    visited_spans = F.filter(
        array(*map(build_stage_span, ALL_STAGES)),
        lambda span: span["first"].isNotNull(),
    )
    deals_df = (
        filter_valid_events(events_df)
        .where(col("new_stage").isin(*ALL_STAGES))
        .groupBy("deal_id")
        .agg(sort_array(visited_spans).alias("stays"))
    )
    spans = col("stays")
    entry_times = col("stays.first.event_timestamp")
    loop_flags = transform(
        spans, lambda span, i: span["last"] > get(spans, i + 1)["first"]
    )
    durations_df = deals_df.groupBy(
        array_join("stays.stage", ">").alias("route"),
        elapsed_hours(array_min(entry_times), array_max(entry_times)).alias("hours"),
    ).agg(
        row_count().alias(FREQUENCY_COLUMN),
        count_if(array_max(loop_flags)).alias("looping"),
    )
    path_stats_df = durations_df.groupBy("route").agg(
        F.sum(FREQUENCY_COLUMN).alias("deal_count"),
        F.sum("looping").alias("looping_deals"),
        quantile("hours", 0.5).alias("median_hours"),
    )
    # Five stages give at most 325 paths, so an unpartitioned window is safe.
    deal_share = col("deal_count") / F.sum("deal_count").over(Window.partitionBy())
    return path_stats_df.select(
        "route",
        "deal_count",
        deal_share.alias("deal_share"),
        "looping_deals",
        "median_hours",
    )
