"""Revision summaries and outlier detection for deal amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from dealtrail.operators.quantiles import (
    FREQUENCY_COLUMN,
    build_histogram,
    compute_medians,
)
from dealtrail.operators.skew import salted_join
from dealtrail.operators.timeline import previous
from dealtrail.plans.events import (
    build_deal_timeline,
    first_event,
    last_event,
    filter_valid_events,
)
from dealtrail.plans.history import current_deals
from dealtrail.sources.scratch import materialize

# An amount is an outlier beyond this many median absolute deviations from its vertical's median.
OUTLIER_SCORE = 10


def summarize_revisions(events: DataFrame) -> DataFrame:
    """Return one row per deal whose amount changed, considering only positive amounts."""
    timeline = build_deal_timeline(filter_valid_events(events).where("deal_value > 0"))
    decrease = col("amount_before") - col("deal_value")
    opening_amount = first_event("deal_value")["deal_value"]
    latest_event = last_event("deal_value", "new_stage")
    net_change = latest_event["deal_value"] - opening_amount
    revisions_df = (
        timeline.measure(amount_before=previous("deal_value"))
        .rows.groupBy("deal_id")
        .agg(
            count_if(decrease < 0).alias("raises"),
            count_if(decrease > 0).alias("cuts"),
            opening_amount.alias("opening_amount"),
            latest_event["deal_value"].alias("latest_amount"),
            latest_event["new_stage"].alias("latest_stage"),
            greatest(F.max(decrease), lit(0))
            .cast("decimal(11,2)")
            .alias("largest_cut"),
            net_change.alias("net_change"),
            (net_change.cast("double") / opening_amount).alias("change_share"),
        )
    )
    return revisions_df.where("raises + cuts > 0")


def find_outliers(dimension: DataFrame, threshold: int = OUTLIER_SCORE) -> DataFrame:
    """Return current deals whose amount is far from their vertical's median, e.g. due to a typo.

    Distance is measured in median absolute deviations (MAD), which is robust to outliers.
    Both medians and the threshold comparison are exact.
    """
    group_cols = ["deal_vertical"]
    priced_df = current_deals(dimension).where("deal_value IS NOT NULL")
    deals_df = materialize(priced_df.select("deal_id", "deal_vertical", "deal_value"))
    amount_histogram_df = materialize(
        build_histogram(deals_df, group_cols, "deal_value")
    )
    medians_df = compute_medians(
        amount_histogram_df, group_cols, "deal_value", "median_value"
    )

    deviation = col("deal_value") - col("median_value")
    mad = col("median_deviation")
    deviation_histogram_df = materialize(
        salted_join(amount_histogram_df, medians_df, group_cols, "inner")
        .groupBy(*group_cols, "median_value", F.abs(deviation).alias("distance"))
        .agg(F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN))
    )
    mad_df = compute_medians(
        deviation_histogram_df,
        [*group_cols, "median_value"],
        "distance",
        "median_deviation",
    )
    return (
        salted_join(deals_df, mad_df.where(mad > 0), group_cols, "inner")
        .where(F.abs(deviation) > mad * threshold)
        .select(
            *deals_df.columns,
            col("median_value").cast("double"),
            mad.cast("double"),
            (deviation.cast("double") / mad).alias("outlier_score"),
        )
    )
