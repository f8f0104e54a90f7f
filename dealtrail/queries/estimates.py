"""Approximate metrics from sketches, and predictions from ML models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dealtrail.plans import estimates, marts, models
from dealtrail.queries.shared import (
    load_dimension,
    write_and_read_back,
    load_transitions,
)
from dealtrail.schemas import TOPIC_POSITION
from dealtrail.sources import inputs
from dealtrail.sources.scratch import materialize

# Default train/test cutoff: models train on records that start before it and test on the rest.
TRAIN_BEFORE = datetime(2024, 3, 1, tzinfo=UTC)


def approx_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of deals that reached each funnel stage, without shuffling deal ids."""
    return estimates.estimate_funnel(inputs.read_staged_events(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of time in stage, per stage and vertical."""
    return estimates.estimate_dwell_quantiles(load_transitions(spark, data_dir))


def approx_active_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate active deals over 1, 7 and 30 days."""
    sketches_df = estimates.daily_activity_sketches(
        inputs.read_staged_events(spark, data_dir)
    )
    return estimates.estimate_active_deals(
        write_and_read_back("daily_activity_sketches", sketches_df)
    )


def deal_win_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier closed deals and predict each deal's win probability as of its creation."""
    deals_df = materialize(
        models.deal_outcomes(inputs.read_staged_events(spark, data_dir), train_before)
    )
    model = models.WinModel.fit(deals_df.where("data_split = 'train'"))
    return model.score(deals_df).select(
        "deal_id", "is_won", "data_split", "win_probability"
    )


def stage_duration_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier completed stage visits and predict each visit's duration as of its start."""
    visits_df = materialize(
        models.visit_lengths(inputs.read_staged_events(spark, data_dir), train_before)
    )
    model = models.DurationModel.fit(visits_df.where("data_split = 'train'"))
    return model.score(visits_df).select(
        *TOPIC_POSITION,
        "deal_id",
        "stage",
        "actual_hours",
        "data_split",
        "predicted_hours"
    )


def owner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster owners into four segments by volume, win rate and deal size, for peer comparison."""
    return models.cluster_owners(marts.rep_performance(load_dimension(spark, data_dir)))
