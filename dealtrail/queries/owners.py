"""Queries on owner performance, deal handoffs and deal amounts."""

from pyspark.sql import DataFrame, SparkSession

from dealtrail.plans import amounts, marts, owners
from dealtrail.queries.shared import load_dimension
from dealtrail.sources import inputs
from dealtrail.sources.scratch import materialize


def top_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's top five open deals by probability-weighted value."""
    return owners.get_top_open_deals(load_dimension(spark, data_dir))


def performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance and closed-deal win rate by owner and vertical, with all subtotals."""
    return owners.compute_performance_rollup(load_dimension(spark, data_dir))


def rolling_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's wins, won value and win rate over a trailing 28-day window."""
    return owners.compute_rolling_win_rate(inputs.read_staged_events(spark, data_dir))


def owner_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deal handoffs between owners, including how many of those deals are won."""
    return owners.handoffs(inputs.read_staged_events(spark, data_dir))


def owner_handoff_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners into connected components, linked directly or transitively by shared deals."""
    return owners.find_owner_components(inputs.read_staged_events(spark, data_dir))


def owner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled owner names that split one person's deals and wins on the leaderboard."""
    return owners.find_name_variants(
        materialize(marts.rep_performance(load_dimension(spark, data_dir)))
    )


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each deal's amount increases and decreases from its first to its latest event."""
    return amounts.summarize_revisions(inputs.read_staged_events(spark, data_dir))


def deal_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current deal amounts that are outliers for their vertical and distort the forecast."""
    return amounts.find_outliers(load_dimension(spark, data_dir))
