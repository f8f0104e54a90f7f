"""Forecast history: daily trend, open value waterfall, backtesting and restatements.

These metrics are defined on the daily snapshot, which has one row per deal per day. To avoid
building it, they aggregate deltas from the days on which a deal's state changes.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    lag,
    lead,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from dealtrail.functions.clock import utc_date
from dealtrail.functions.numbers import (
    MONEY_TYPE,
    sum_money,
    row_count,
    sum_or_zero,
    round_to_cents,
)
from dealtrail.functions.stages import win_probability
from dealtrail.operators.days import (
    DAYS_PER_WEEK,
    count_days_before,
    fill_missing_days,
    explode_day_range,
    compute_weekly_changes,
)
from dealtrail.operators.joins import union_by_name
from dealtrail.plans.events import (
    last_event,
    sortable_event_struct,
    filter_valid_events,
)
from dealtrail.plans.history import build_snapshot_intervals, get_versions_as_of_dates
from dealtrail.sources.frames import create_literal_df
from dealtrail.vocabulary import (
    TERMINAL_STAGES,
    FUNNEL_STAGES,
    INVOICED,
    LOST,
    OPEN_STAGES,
    UNFINISHED_STAGES,
    WON_STAGES,
)


def compute_daily_trend(dimension: DataFrame, as_of: date) -> DataFrame:
    """Compute the end-of-day weighted forecast per stage and its week-over-week change."""
    intervals = build_snapshot_intervals(dimension, as_of).where(
        col("deal_stage").isin(*FUNNEL_STAGES)
    )
    entries_and_exits = intervals.selectExpr(
        "deal_stage",
        "deal_value",
        "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (snapshot_date, sign)",
    )
    deltas = (
        entries_and_exits.where(col("snapshot_date") <= as_of)
        .groupBy("deal_stage", "snapshot_date")
        .agg(
            F.sum("sign").alias("deals"),
            sum_money(F.expr("sign * deal_value")).alias("value"),
        )
    )
    daily_deltas = fill_missing_days(
        deltas, "snapshot_date", as_of, ["deals", "value"], by=["deal_stage"]
    )

    stage_window = Window.partitionBy("deal_stage").orderBy("snapshot_date")
    total_value = F.sum("value").over(stage_window)
    running_totals = daily_deltas.select(
        "snapshot_date",
        "deal_stage",
        F.sum("deals").over(stage_window).alias("deal_count"),
        total_value.alias("total_value"),
        round_to_cents(total_value * win_probability("deal_stage")).alias(
            "weighted_value"
        ),
    )
    prior_week_value = lag("weighted_value", DAYS_PER_WEEK, 0).over(stage_window)
    week_change = (col("weighted_value") - prior_week_value).cast(MONEY_TYPE)
    return running_totals.withColumn("week_change", week_change).where("deal_count > 0")


def compute_open_value_waterfall(dimension: DataFrame, as_of: date) -> DataFrame:
    """Reconcile the opening and closing balance of open deal value per week ending on Sunday."""
    last_sunday = as_of - timedelta(days=as_of.isoweekday() % DAYS_PER_WEEK)
    intervals = build_snapshot_intervals(
        dimension.where("deal_id IS NOT NULL"), last_sunday
    )
    changes = compute_weekly_changes(
        intervals, "deal_id", ["deal_stage", "deal_value"], last_sunday
    )

    def is_in_stages(state_col: str, *stages: str) -> Column:
        return col(f"{state_col}.deal_stage").isin(*stages).eqNullSafe(True)

    old_amount = zeroifnull("before.deal_value")
    new_amount = zeroifnull("after.deal_value")
    was_open = is_in_stages("before", *OPEN_STAGES)
    is_open = is_in_stages("after", *OPEN_STAGES)
    is_other_stage = ~is_in_stages("after", *OPEN_STAGES, *WON_STAGES, LOST)
    flow_aggs = {
        "added_value": sum_money(new_amount, where=is_open & ~was_open),
        "repriced_value": sum_money(new_amount - old_amount, where=was_open & is_open),
        "won_value": sum_money(
            old_amount, where=was_open & is_in_stages("after", *WON_STAGES)
        ),
        "lost_value": sum_money(
            old_amount, where=was_open & is_in_stages("after", LOST)
        ),
        "other_value": sum_money(old_amount, where=was_open & is_other_stage),
    }
    active_weeks = changes.groupBy(col("day").alias("week_end")).agg(
        *(expr.alias(name) for name, expr in flow_aggs.items())
    )
    all_weeks = fill_missing_days(
        active_weeks, "week_end", last_sunday, list(flow_aggs), step=DAYS_PER_WEEK
    )
    net_change = F.expr(
        "added_value + repriced_value - won_value - lost_value - other_value"
    )
    closing_value = F.sum(net_change).over(Window.orderBy("week_end"))
    return all_weeks.select(
        "week_end",
        (closing_value - net_change).alias("opening_value"),
        *flow_aggs,
        closing_value.alias("closing_value"),
    )


def backtest_forecast(
    dimension: DataFrame, report_dates: Sequence[date], as_of: date
) -> DataFrame:
    """Compare the forecast on each earlier report date with its deals' outcomes at `as_of`."""
    dates = [day for day in report_dates if day < as_of] + [as_of]
    versions = get_versions_as_of_dates(dimension.where("deal_id IS NOT NULL"), dates)
    # Each deal has one row per date regardless of its event count; the latest row is its outcome.
    latest_first_window = Window.partitionBy("deal_id").orderBy(desc("report_date"))
    outcome = first(struct("deal_stage", "deal_value")).over(latest_first_window)
    was_forecast = (col("report_date") < as_of) & col("deal_stage").isin(
        *UNFINISHED_STAGES
    )

    is_invoiced = col("outcome.deal_stage") == INVOICED
    forecast_value = round_to_cents(
        sum_money("deal_value") * win_probability("deal_stage")
    )
    invoiced_value = sum_money("outcome.deal_value", where=is_invoiced)
    return (
        versions.withColumn("outcome", outcome)
        .where(was_forecast)
        .groupBy("report_date", "deal_stage")
        .agg(
            row_count().alias("deal_count"),
            forecast_value.alias("forecast_value"),
            count_if(is_invoiced).alias("invoiced_deals"),
            count_if(col("outcome.deal_stage") == LOST).alias("lost_deals"),
            invoiced_value.alias("invoiced_value"),
            (count_if(is_invoiced) / row_count()).alias("invoiced_share"),
            (forecast_value - invoiced_value).alias("forecast_error"),
        )
    )


def compute_restatement(events: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Compute each report date's forecast as reported at end of day and as restated since.

    The restated view includes an event from the first report date on or after its event time; the
    reported view also requires it to have arrived. Each deal is reduced to its latest events per
    period before the shuffle, and its state is then forward-filled over periods with no changes.
    """
    dates = sorted(set(report_dates))
    known_date = utc_date(greatest("event_timestamp", "_kafka_timestamp"))
    indexed_events = count_days_before(
        filter_valid_events(events), "happened", dates, utc_date("event_timestamp")
    )
    indexed_events = count_days_before(indexed_events, "known", dates, known_date)

    event_struct = sortable_event_struct("new_stage", "deal_value")
    period = col("period")
    latest_per_period = (
        indexed_events.withColumn(
            "period", explode(array_distinct(array("happened", "known")))
        )
        .where(period < len(dates))
        .groupBy("deal_id", "period")
        .agg(
            F.max(event_struct).alias("restated"),
            F.max(when(period == col("known"), event_struct)).alias("reported"),
        )
    )
    deal_window = Window.partitionBy("deal_id").orderBy("period")
    states = latest_per_period.select(
        "period",
        lead("period", 1, len(dates)).over(deal_window).alias("next_period"),
        *(
            F.max(view).over(deal_window).alias(view)
            for view in ("reported", "restated")
        ),
    )

    def weighted_value(view: str) -> Column:
        return col(f"{view}.deal_value") * win_probability(f"{view}.new_stage")

    is_changed = F.expr(
        "reported IS NULL OR NOT reported.new_stage <=> restated.new_stage"
        " OR NOT reported.deal_value <=> restated.deal_value"
    )
    count_aggs = {
        "reported_deals": count("reported"),
        "restated_deals": count("restated"),
        "changed_deals": count_if(is_changed),
    }
    value_aggs = {
        f"{view}_value": F.sum(weighted_value(view))
        for view in ("reported", "restated")
    }
    interval_totals = states.groupBy("period", "next_period").agg(
        *(expr.alias(name) for name, expr in (count_aggs | value_aggs).items())
    )
    exploded_totals = explode_day_range(
        interval_totals, dates, "period", "next_period", "report_date"
    )
    date_spine = create_literal_df(
        events.sparkSession, [(day,) for day in dates], "report_date date"
    )
    return (
        union_by_name([date_spine, exploded_totals])
        .groupBy("report_date")
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_aggs),
            *(round_to_cents(sum_or_zero(name)).alias(name) for name in value_aggs),
        )
    )


def compute_empirical_forecast(events: DataFrame) -> DataFrame:
    """Forecast value per vertical and stage using the outcomes of the vertical's closed deals.

    Falls back to the fixed probability if no closed deal in the vertical passed through the stage.
    """
    deals = (
        filter_valid_events(events)
        .groupBy("deal_id")
        .agg(
            last_event("new_stage", "deal_value", "deal_vertical").alias("last"),
            *(
                bool_or(col("new_stage") == stage).alias(stage)
                for stage in UNFINISHED_STAGES
            ),
        )
    )
    current_stage = col("last.new_stage")
    visited_stage = col("passed")
    is_current_stage = current_stage == col("stage")
    closed_count = count_if(visited_stage & current_stage.isin(*TERMINAL_STAGES))
    invoiced_count = count_if(visited_stage & (current_stage == INVOICED))
    fixed_probability = win_probability("stage").cast("double")
    probability = coalesce(try_divide(invoiced_count, closed_count), fixed_probability)
    current_value = sum_money("last.deal_value", where=is_current_stage)
    return (
        deals.unpivot(["last"], list(UNFINISHED_STAGES), "stage", "passed")
        .groupBy("last.deal_vertical", "stage")
        .agg(
            closed_count.alias("closed_deals"),
            invoiced_count.alias("invoiced_deals"),
            probability.alias("learned_probability"),
            count_if(is_current_stage).alias("current_deals"),
            current_value.alias("current_value"),
            (current_value * probability).alias("learned_value"),
        )
    )
