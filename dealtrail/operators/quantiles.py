"""Exact per-group quantiles, computed from value histograms instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, percentile

from dealtrail.functions.numbers import row_count
from dealtrail.operators.timeline import Timeline, sum_before, total

FREQUENCY_COLUMN = "frequency"


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the occurrences of each non-null value per group."""
    grouped = df.where(isnotnull(value_col)).groupBy(*group_cols, value_col)
    return grouped.agg(row_count().alias(FREQUENCY_COLUMN))


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate expression for the exact, linearly interpolated quantile of a histogram.

    A group's distinct values are held in memory, so use this only for values of bounded
    cardinality, such as whole hours. Otherwise use `compute_medians`.
    """
    return percentile(value_col, fraction, col(FREQUENCY_COLUMN))


def compute_medians(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group from a materialized histogram of any cardinality.

    The median is the midpoint of the values that have at most half of the rows on either side.
    Decimal input produces a decimal median.
    """
    cumulative = Timeline.of(histogram_df, group_cols, [value_col]).measure(
        below=sum_before(FREQUENCY_COLUMN), size=total(FREQUENCY_COLUMN)
    )
    count_below = col("below")
    group_size = col("size")
    count_above = group_size - count_below - col(FREQUENCY_COLUMN)
    middle_df = cumulative.rows.where(
        (count_below * 2 <= group_size) & (count_above * 2 <= group_size)
    )
    return middle_df.groupBy(*group_cols).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(output_col)
    )
