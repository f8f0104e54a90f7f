"""ML models for win probability, stage duration and owner segmentation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    dayname,
    exp,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    log1p,
    log2,
    when,
    zeroifnull,
)

from dealtrail.functions.clock import utc_date, elapsed_hours
from dealtrail.functions.stages import is_creation
from dealtrail.operators.regression import LinearPredictor
from dealtrail.operators.skew import salted_join
from dealtrail.plans.events import first_event, last_event, filter_valid_events
from dealtrail.plans.history import build_stage_visits
from dealtrail.schemas import TOPIC_POSITION
from dealtrail.sources.scratch import materialize
from dealtrail.vocabulary import LOST, WON_STAGES

# Ridge penalty on per-owner log-odds. An owner's own history gets 50% weight at about 20 deals.
_OWNER_SHRINKAGE = 4.0

# Clipping bound for scores, so probabilities never reach 0 or 1 and predicted hours stay finite.
_MAX_LOG_ODDS = 20.0


def deal_outcomes(events: DataFrame, train_before: datetime) -> DataFrame:
    """Return one row per created deal, with its creation-time features and `is_won` label."""
    feature_cols = ["deal_owner", "deal_value", "metadata_source", "deal_vertical"]
    deals = (
        filter_valid_events(events)
        .groupBy("deal_id")
        .agg(
            first_event(*feature_cols, where=is_creation()).alias("creation"),
            last_event("new_stage")["new_stage"].alias("stage_now"),
        )
    )
    current_stage = col("stage_now")
    is_won = when(current_stage.isin(*WON_STAGES), True).when(
        current_stage == LOST, False
    )
    return (
        deals.where("creation IS NOT NULL")
        .select("deal_id", "creation.*", is_won.alias("is_won"))
        .select(
            "deal_id",
            *feature_cols,
            "is_won",
            _assign_data_split("is_won", train_before),
        )
    )


def visit_lengths(events: DataFrame, train_before: datetime) -> DataFrame:
    """Return each visit to an unfinished stage, with entry-time features and whole hours spent."""
    duration_hours = elapsed_hours("event_timestamp", "left_at")
    return (
        build_stage_visits(events)
        .withColumns({"stage": col("new_stage"), "actual_hours": duration_hours})
        .select(
            *TOPIC_POSITION,
            "deal_id",
            "stage",
            "event_timestamp",
            "deal_value",
            "metadata_source",
            "deal_vertical",
            "actual_hours",
            _assign_data_split("actual_hours", train_before),
        )
    )


@dataclass(frozen=True)
class WinModel:
    """Logistic regression on vertical, source and amount, plus a regularized per-owner effect.

    Owner cardinality is unbounded, so owner effects are kept in a DataFrame, not the regression.
    """

    regression: LinearPredictor
    owner_effects: DataFrame

    @classmethod
    def fit(cls, outcomes: DataFrame) -> WinModel:
        """Fit the model on all the given `deal_outcomes` rows, which must be closed deals."""
        features = _deal_features()
        training_df = outcomes.withColumns(
            features | {"won": col("is_won").cast("double")}
        )
        regression = LinearPredictor.of_log_odds(training_df, list(features), "won")

        probability = _sigmoid(col("log_odds"))
        hessian = F.sum(probability * (1 - probability)) + _OWNER_SHRINKAGE
        newton_step = F.sum(col("won") - probability) / hessian
        grouped_by_owner = regression.apply(training_df, "log_odds").groupBy(
            "deal_owner"
        )
        return cls(regression, grouped_by_owner.agg(newton_step.alias("owner_effect")))

    def score(self, deals: DataFrame) -> DataFrame:
        """Add a `win_probability` column. Categories unseen in training have no effect."""
        deals_with_effects = salted_join(
            deals, self.owner_effects, ["deal_owner"], "left"
        )
        probability = _sigmoid(col("log_odds") + zeroifnull("owner_effect"))
        scored = self.regression.apply(
            deals_with_effects.withColumns(_deal_features()), "log_odds"
        )
        return scored.select(*deals.columns, probability.alias("win_probability"))


@dataclass(frozen=True)
class DurationModel:
    """Linear regression on log-transformed hours in stage.

    Durations are roughly log-normal, so this predicts the median, which minimizes absolute error.
    """

    regression: LinearPredictor

    @classmethod
    def fit(cls, visits: DataFrame) -> DurationModel:
        """Fit the model on all the given `visit_lengths` rows, which must be completed visits."""
        features = _visit_features()
        training_df = visits.withColumns(
            features | {"log_hours": log1p("actual_hours")}
        )
        return cls(LinearPredictor.of_mean(training_df, list(features), "log_hours"))

    def score(self, visits: DataFrame) -> DataFrame:
        """Add a `predicted_hours` column. Categories unseen in training have no effect."""
        predicted_hours = expm1(_clip(col("log_hours"), 0.0, _MAX_LOG_ODDS))
        scored = self.regression.apply(
            visits.withColumns(_visit_features()), "log_hours"
        )
        return scored.select(*visits.columns, predicted_hours.alias("predicted_hours"))


def cluster_owners(
    reps: DataFrame, num_clusters: int = 4, min_deals: int = 5
) -> DataFrame:
    """Cluster owners with at least `min_deals` deals by volume, win rate and size using k-means."""
    owner_metrics = reps.select(
        "deal_owner", "total_deals", "win_rate", "avg_deal_value"
    )
    is_eligible = isnotnull("deal_owner") & (col("total_deals") >= min_deals)
    owners = materialize(owner_metrics.where(is_eligible))
    log_deal_size = log1p(greatest("avg_deal_value", lit(0)))
    feature_array = array(
        ln("total_deals"), col("win_rate").cast("double"), log_deal_size
    )
    has_variance = owners.agg(F.min(feature_array) != F.max(feature_array)).first()[0]
    if not has_variance:
        return owners.withColumn("segment_id", lit(0))

    features_df = owners.withColumn("point", array_to_vector(feature_array))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    k_means = KMeans(
        k=num_clusters, predictionCol="segment_id", maxIter=100, tol=1e-3, seed=0
    )
    model = Pipeline(stages=[scaler, k_means]).fit(features_df)
    return model.transform(features_df).select(*owners.columns, "segment_id")


def _assign_data_split(label_col: str, train_before: datetime) -> Column:
    split = when(isnull(label_col), "unlabelled")
    split = split.when(col("event_timestamp") < train_before, "train")
    return split.otherwise("test").alias("data_split")


def _deal_features() -> dict[str, Column]:
    """Return deal features. String columns are categorical.

    Amounts are binned in half steps of log2; missing or non-positive ones get their own category.
    """
    is_priced = (col("deal_value") > 0).eqNullSafe(True)
    return {
        "vertical": col("deal_vertical"),
        "source": col("metadata_source"),
        "unpriced": when(~is_priced, "yes"),
        "size": when(is_priced, F.round(log2("deal_value") * 2)),
    }


def _visit_features() -> dict[str, Column]:
    """Return deal features plus the stage and its interaction terms.

    The effects of vertical, source and weekday on duration vary by stage.
    """

    def cross_with_stage(feature: Column | str) -> Column:
        return concat("stage", lit("/"), feature)

    return _deal_features() | {
        "stage_entered": col("stage"),
        "stage_vertical": cross_with_stage("deal_vertical"),
        "stage_source": cross_with_stage("metadata_source"),
        "stage_weekday": cross_with_stage(dayname(utc_date("event_timestamp"))),
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-_clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def _clip(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
