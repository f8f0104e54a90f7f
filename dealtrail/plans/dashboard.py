"""Sales dashboard datasets, computed from the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from dealtrail.functions.numbers import sum_or_zero
from dealtrail.functions.stages import stage_rank
from dealtrail.operators.joins import union_by_name
from dealtrail.operators.timeline import Timeline, position
from dealtrail.vocabulary import FUNNEL_STAGES, OPEN_STAGES

# Maps each leaderboard column to its source column in the owner mart.
LEADERBOARD_COLUMNS = {
    "rep": "deal_owner",
    "deals": "total_deals",
    "won": "won_deals",
    "win_rate_pct": "win_rate",
    "won_value": "won_value",
    "open_value": "open_value",
    "avg_deal": "avg_deal_value",
}


def compute_headline_kpis(reps: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return one row of totals. The win rate is a ratio of totals, not a mean of owners' rates."""
    metrics_df = union_by_name(
        [
            reps.select("total_deals", "won_deals", "open_value"),
            forecast.select("deal_stage", "weighted_value"),
        ]
    )
    total_deals = sum_or_zero("total_deals")
    won_deals = sum_or_zero("won_deals")
    is_open = col("deal_stage").isin(*OPEN_STAGES)
    return metrics_df.agg(
        total_deals.alias("total_deals"),
        won_deals.alias("won_deals"),
        zeroifnull(try_divide(won_deals * 100, total_deals)).alias("win_rate"),
        sum_or_zero("weighted_value").cast("double").alias("total_weighted_value"),
        sum_or_zero("weighted_value", where=is_open)
        .cast("double")
        .alias("open_weighted_value"),
        sum_or_zero("open_value").cast("double").alias("open_value"),
    )


def compute_callouts(
    funnel: DataFrame, velocity: DataFrame, reps: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return one row with the lowest-converting stage, bottleneck count and forecast coverage.

    Ties go to the earliest stage. The stage is null if no stage has a conversion rate.
    """
    funnel_step = struct("conversion_rate", stage_rank("stage"), "stage").alias("step")
    metrics_df = union_by_name(
        [
            funnel.where("conversion_rate IS NOT NULL").select(funnel_step),
            velocity.select("is_bottleneck"),
            reps.select("total_deals"),
            forecast.select("deal_count"),
        ]
    )
    drop_off_step = F.min("step")
    return metrics_df.agg(
        drop_off_step["stage"].alias("drop_off_stage"),
        drop_off_step["conversion_rate"].alias("drop_off_rate"),
        count_if("is_bottleneck").alias("bottleneck_count"),
        sum_or_zero("deal_count").alias("forecast_deals"),
        sum_or_zero("total_deals").alias("total_deals"),
    )


def summary(
    funnel: DataFrame, velocity: DataFrame, reps: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Combine the headline KPIs and the callouts into one row."""
    combined_df = union_by_name(
        [
            compute_headline_kpis(reps, forecast),
            compute_callouts(funnel, velocity, reps, forecast),
        ]
    )
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def compute_open_forecast(forecast: DataFrame) -> DataFrame:
    """Return the forecast for open stages, adding `discounted_value` (total minus weighted)."""
    discount = (col("total_value") - col("weighted_value")).cast("decimal(32,2)")
    open_stages_df = forecast.where(col("deal_stage").isin(*OPEN_STAGES))
    return open_stages_df.drop("stage_order").withColumn("discounted_value", discount)


def build_leaderboard(reps: DataFrame) -> DataFrame:
    """Rank all owners in the stored owner mart and rename its columns for the dashboard."""
    display_cols = [
        col(source).alias(label) for label, source in LEADERBOARD_COLUMNS.items()
    ]
    return cast_decimals_to_double(
        add_owner_sort_position(reps).select("sort_position", *display_cols)
    )


def add_owner_sort_position(reps: DataFrame) -> DataFrame:
    """Add `sort_position`, ordering by won value (descending, nulls last), then by owner name."""
    sortable_df = reps.withColumns(
        {"_unknown": isnull("won_value"), "_lack": -col("won_value")}
    )
    return _add_sort_position(sortable_df, ["_unknown", "_lack", "deal_owner"]).drop(
        "_unknown", "_lack"
    )


def add_stage_sort_position(mart: DataFrame, stage_col: str) -> DataFrame:
    """Add `sort_position`, with funnel stages first in business order, then all other stages."""
    rank = coalesce(stage_rank(stage_col), lit(len(FUNNEL_STAGES) + 1))
    return _add_sort_position(
        mart.withColumn("_rank", rank), ["_rank", stage_col]
    ).drop("_rank")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for compatibility with charts and pandas."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def _add_sort_position(df: DataFrame, order_cols: list[str]) -> DataFrame:
    return Timeline.of(df, [], order_cols).measure(sort_position=position()).rows
