"""Owner analytics: top deals, performance rollups, rolling win rates, handoffs and teams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    trim,
    try_divide,
    unix_date,
    when,
)

from dealtrail.functions.clock import utc_date
from dealtrail.functions.numbers import sum_money, row_count
from dealtrail.functions.stages import is_transition_to
from dealtrail.operators.components import find_connected_components
from dealtrail.operators.dedup import first_per_key, top_n_per_key
from dealtrail.operators.timeline import Timeline, final, min_before, previous, total
from dealtrail.plans.events import build_deal_timeline, filter_valid_events
from dealtrail.plans.history import current_deals
from dealtrail.plans.marts import compute_deal_weights
from dealtrail.schemas import EVENT_ORDER
from dealtrail.sources.scratch import materialize
from dealtrail.vocabulary import LOST, OPEN_STAGES, WON_STAGES

# Grains of the performance rollup, indexed by grouping ID.
ROLLUP_GRAINS = ("owner_vertical", "owner", "vertical", "all")

ROLLING_WINDOW_DAYS = 28


def get_top_open_deals(dimension: DataFrame, n: int = 5) -> DataFrame:
    """Return each owner's top `n` open deals by probability-weighted value."""
    is_priced_and_open = isnotnull("deal_value") & col("deal_stage").isin(*OPEN_STAGES)
    candidates = compute_deal_weights(current_deals(dimension)).where(
        is_priced_and_open
    )
    order_by = [desc("weighted_value"), "deal_id"]
    return top_n_per_key(candidates, ["deal_owner"], order_by, n, "deal_rank").select(
        "deal_owner",
        "deal_rank",
        "deal_id",
        "deal_name",
        "deal_stage",
        "deal_value",
        "weighted_value",
    )


def compute_performance_rollup(dimension: DataFrame) -> DataFrame:
    """Aggregate performance by owner and vertical, with all subtotals and closed-deal win rates.

    Subtotals are rolled up from the finest grain, so each deal is aggregated only once.
    """
    stage = col("deal_stage")
    metrics = {
        "total_deals": row_count(),
        "won_deals": count_if(stage.isin(*WON_STAGES)),
        "lost_deals": count_if(stage == LOST),
        "won_value": sum_money("deal_value", where=stage.isin(*WON_STAGES)),
        "open_value": sum_money("deal_value", where=stage.isin(*OPEN_STAGES)),
    }
    group_cols = ["deal_owner", "deal_vertical"]
    base_totals = (
        current_deals(dimension)
        .groupBy(*group_cols)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    grain = get(lit(list(ROLLUP_GRAINS)), grouping_id().cast("int"))
    cube_totals = base_totals.cube(*group_cols).agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in metrics)
    )
    win_rate = try_divide(col("won_deals") * 100, F.expr("won_deals + lost_deals"))
    return cube_totals.select(
        "grain", *group_cols, *metrics, win_rate.alias("closed_win_rate")
    )


def compute_rolling_win_rate(events: DataFrame) -> DataFrame:
    """Compute each owner's trailing 28-day closes and wins, using only each deal's first close."""
    close_events = filter_valid_events(events).where(
        is_transition_to(*WON_STAGES, LOST)
    )
    is_win = col("new_stage") != LOST
    daily_totals = (
        first_per_key(close_events, ["deal_id"], EVENT_ORDER)
        .groupBy("deal_owner", utc_date("event_timestamp").alias("close_date"))
        .agg(
            row_count().alias("closed_today"),
            count_if(is_win).alias("won_today"),
            sum_money("deal_value", where=is_win).alias("won_value_today"),
        )
    )
    owner_window = Window.partitionBy("deal_owner").orderBy(unix_date("close_date"))
    rolling_window = owner_window.rangeBetween(
        1 - ROLLING_WINDOW_DAYS, Window.currentRow
    )
    closed_count = F.sum("closed_today").over(rolling_window)
    won_count = F.sum("won_today").over(rolling_window)
    return daily_totals.select(
        "deal_owner",
        "close_date",
        "closed_today",
        closed_count.alias("closed_28d"),
        won_count.alias("won_28d"),
        F.sum("won_value_today").over(rolling_window).alias("won_value_28d"),
        (won_count * 100 / closed_count).alias("win_rate_28d"),
    )


def handoffs(events: DataFrame) -> DataFrame:
    """Aggregate handoffs per owner pair, with the wins otherwise credited only to the last owner."""
    owner_timeline = build_deal_timeline(
        filter_valid_events(events).where("deal_owner IS NOT NULL")
    ).measure(from_owner=previous("deal_owner"), end=final("new_stage", "deal_value"))
    deal_handoffs = (
        owner_timeline.rows.where("from_owner != deal_owner")
        .groupBy(
            "from_owner",
            col("deal_owner").alias("to_owner"),
            "deal_id",
            col("end.new_stage").isin(*WON_STAGES).alias("is_won"),
            col("end.deal_value").alias("final_value"),
        )
        .agg(row_count().alias("handoffs"))
    )
    return deal_handoffs.groupBy("from_owner", "to_owner").agg(
        F.sum("handoffs").alias("handoffs"),
        row_count().alias("deal_count"),
        count_if("is_won").alias("won_deals"),
        sum_money("final_value", where=col("is_won")).alias("won_value"),
    )


def find_name_variants(reps: DataFrame) -> DataFrame:
    """Find rows in the stored owner mart whose owner is a spelling variant of another row's.

    The marts match names exactly, so differences in case, surrounding spaces or Unicode form split
    one person's results. The spelling with the most deals is the canonical `usual_name`.
    """
    normalized = reps.where("deal_owner IS NOT NULL").withColumn(
        "person", collate(trim("deal_owner"), "UNICODE_CI")
    )
    canonical_names = first_per_key(
        normalized, ["person"], [desc("total_deals"), "deal_owner"]
    )
    return (
        normalized.join(
            canonical_names.selectExpr("person", "deal_owner AS usual_name"), "person"
        )
        .where("deal_owner != usual_name")
        .select("deal_owner", "usual_name", "total_deals", "won_value")
    )


def find_owner_components(events: DataFrame) -> DataFrame:
    """Group owners into connected components of those who share deals, directly or transitively.

    Each of a deal's owners gets an edge to the first owner by name (the anchor), which yields the
    same components as linking every pair. Deals are counted only for their anchor, to avoid
    double counting.
    """
    events_with_owner = events.where("deal_owner IS NOT NULL")
    deal_owner_pairs = materialize(
        events_with_owner.select("deal_id", "deal_owner").distinct()
    )
    sorted_owners = Timeline.of(deal_owner_pairs, ["deal_id"], ["deal_owner"])
    has_deal_id = isnotnull("deal_id")
    edges = materialize(
        sorted_owners.measure(anchor=min_before(when(has_deal_id, col("deal_owner"))))
        .rows.groupBy("deal_owner", "anchor")
        .agg(count_if(has_deal_id & isnull("anchor")).alias("anchored_deals"))
    )
    components = find_connected_components(
        edges.where("anchor IS NOT NULL").select("deal_owner", "anchor")
    )
    members = materialize(
        edges.groupBy("deal_owner")
        .agg(F.sum("anchored_deals").alias("deals"))
        .join(components.withColumnRenamed("node", "deal_owner"), "deal_owner", "left")
        .select("deal_owner", coalesce("root", "deal_owner").alias("group_id"), "deals")
    )
    groups = Timeline.of(members, ["group_id"], ["deal_owner"])
    return groups.measure(
        group_size=total(lit(1)), group_deals=total("deals")
    ).rows.drop("deals")
