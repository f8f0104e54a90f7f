"""Linear models on a few low-cardinality features, fitted with MLlib.

Examples with identical features are pre-aggregated into weighted rows. Only that aggregation scans
the full training set, so the cost per optimizer iteration is independent of the example count.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    from_json,
    lit,
    transform,
    unwrap_udt,
    zeroifnull,
)

from dealtrail.functions.numbers import row_count
from dealtrail.functions.vectors import dot_product
from dealtrail.operators.joins import union_by_name
from dealtrail.sources.frames import create_literal_df
from dealtrail.sources.scratch import ScratchDir

# Feature hashing dimension, which bounds the model size regardless of the input data.
_NUM_HASHED_FEATURES = 1 << 14

_FIT_PARAMS = {"weightCol": "weight", "regParam": 1e-3, "maxIter": 25}


@dataclass(frozen=True)
class LinearPredictor:
    """A fitted linear predictor. String features are categorical, and null features are ignored.

    Only the fitted parameters are stored. An MLlib model references the session through its training
    summary and cannot be serialized to executors once that session has used an `Observation`.
    """

    features: tuple[str, ...]
    weights: dict[int, float]
    intercept: float

    @classmethod
    def of_log_odds(
        cls, training_df: DataFrame, features: Sequence[str], label_col: str
    ) -> LinearPredictor:
        """Fit a logistic regression on a binary (0 or 1) label."""
        grouped = training_df.groupBy(*features, col(label_col).alias("label"))
        weighted_df = grouped.agg(row_count().alias("weight"))
        return cls._fit(LogisticRegression(**_FIT_PARAMS), weighted_df, features)

    @classmethod
    def of_mean(
        cls, training_df: DataFrame, features: Sequence[str], label_col: str
    ) -> LinearPredictor:
        """Fit a least-squares regression."""
        grouped = training_df.groupBy(*features)
        weighted_df = grouped.agg(
            avg(label_col).alias("label"), row_count().alias("weight")
        )
        return cls._fit(
            LinearRegression(solver="l-bfgs", **_FIT_PARAMS), weighted_df, features
        )

    @classmethod
    def _fit(
        cls,
        estimator: LogisticRegression | LinearRegression,
        weighted_df: DataFrame,
        features: Sequence[str],
    ) -> LinearPredictor:
        # Two featureless examples act as a weak prior, so small or single-class datasets still fit.
        prior_df = create_literal_df(
            weighted_df.sparkSession, [(0, 1), (1, 1)], "label double, weight bigint"
        )
        with ScratchDir(weighted_df.sparkSession) as scratch:
            model = estimator.fit(
                _hash_features(
                    scratch.materialize(union_by_name([weighted_df, prior_df])),
                    features,
                )
            )
        coefficients = enumerate(model.coefficients.toArray().tolist())
        return cls(
            tuple(features), {i: w for i, w in coefficients if w}, model.intercept
        )

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's score as `output_col`. Unseen categories have zero weight."""
        parsed_weights = from_json(lit(json.dumps(self.weights)), "map<string, double>")
        weights_by_index = parsed_weights.cast("map<int, double>")
        active_weights = transform(
            "features.indices", lambda index: zeroifnull(weights_by_index[index])
        )
        score = dot_product(active_weights, col("features.values")) + self.intercept
        features_df = _hash_features(df, self.features).withColumn(
            "features", unwrap_udt("features")
        )
        return features_df.withColumn(output_col, score).drop("features")


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(df)
