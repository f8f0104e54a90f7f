"""A Bradley-Terry quality classifier trained on pairwise preferences.

Each document's strength is a linear function of its features. The probability that one document is
preferred over another is the logistic function of their difference in strength. Documents below a
quantile of the strength distribution are rejected.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    xxhash64,
)

from dealtrail.llm.text import null_to_empty
from dealtrail.llm.workspace import materialize_result
from dealtrail.sources.frames import create_literal_df

# Maximum number of training pairs, which also bounds the data collected to the driver for fitting.
MAX_PAIRS = 100_000

# Histogram bin width, and so the quantile precision. Features are bounded, so there are few bins.
STRENGTH_STEP = 1 / 256

_PAIRS_PER_DOCUMENT = 8
_RIDGE_PENALTY = 4.0
_MIN_FEATURE_SCALE = 0.1
_NEWTON_STEPS = 50

# Character classes, identified by the leading UTF-8 byte.
_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_CHARACTER_CLASS_MASKS = np.array(
    [[byte in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)
_SENTENCE_TERMINATORS = (b".", b"?", b"!", b'"')


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on `labels` (doc_id, quality of 0 or 1), then score and classify all documents.

    Returns `doc_id`, `score`, `predicted` and `strength` for each row of `docs`. The score is the
    probability of being preferred over the document at the `reject_share` quantile of the corpus,
    and `predicted` is 1 for scores of at least 0.5. The default quantile is the one that best fits
    the labels.

    Scores depend only on the text, so identical texts get the same score and prediction. Null text
    is treated as empty. Labels that are null or match no document are ignored, and conflicting
    labels resolve to the lowest. Unless both classes are present, every score is 0.5. Other
    columns are not read, and empty input produces empty output.
    """
    features_df = extract_document_features(docs)
    valid_labels = labels.where(col("quality").isin(0, 1)).select("doc_id", "quality")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    valid_labels = materialize_result(
        valid_labels.join(features_df, "doc_id", "left_semi")
    )
    weights = fit_weights(
        features_df, build_preference_pairs(valid_labels, max_pairs), max_pairs
    )
    strengths_df = features_df.select("doc_id", strength(weights).alias("strength"))
    threshold = (
        select_quantile_threshold(strengths_df, valid_labels, reject_share)
        if weights.any()
        else 0.0
    )
    score = 1 / (1 + exp(threshold - col("strength")))
    return strengths_df.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "strength",
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with each document's `doc_id` and `features`."""

    @arrow_udf("array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_features(text.as_py()) for text in texts],
            pa.list_(pa.float32()),
        )

    features_col = features_udf(null_to_empty("text").cast("binary"))
    return materialize_result(docs.select("doc_id", features_col.alias("features")))


def extract_text_features(text: bytes) -> list[float]:
    """Compute language-agnostic features over the full text, all ratios in [0, 1]."""
    char_class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    words = text.lower().split()
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *np.sqrt(char_class_counts / max(char_class_counts.sum(), 1)),
        1 / math.sqrt(n_words),
        np.count_nonzero(lengths == 1) / n_words,
        np.count_nonzero((lengths > 1) & (lengths <= 4)) / n_words,
        np.count_nonzero(lengths > 20) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        len(lines) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines) / n_lines,
    ]


def build_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Pair positive (`winner`) with negative (`loser`) documents, avoiding a full cross join."""
    positive_ids, negative_ids = (
        _sample_rows(
            labels.where(col("quality") == quality).select("doc_id"), max_pairs
        )[0].to_pylist()
        for quality in (1, 0)
    )
    pairs_per_offset = max(len(positive_ids), len(negative_ids), 1)
    n_offsets = min(
        _PAIRS_PER_DOCUMENT,
        len(positive_ids),
        len(negative_ids),
        max_pairs // pairs_per_offset,
    )
    pairs = (
        (
            positive_ids[i % len(positive_ids)],
            negative_ids[(i + offset) % len(negative_ids)],
        )
        for offset in range(n_offsets)
        for i in range(pairs_per_offset)
    )
    id_type = dict(labels.dtypes)["doc_id"]
    return create_literal_df(
        labels.sparkSession, pairs, f"winner {id_type}, loser {id_type}"
    )


def fit_weights(
    features_df: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Minimise the logistic loss on the feature differences of (`winner`, `loser`) pairs.

    If there are more than `max_pairs` pairs, a deterministic sample of that size is used.
    """
    sampled_pairs = _sample_rows(pairs.select("winner", "loser"), max_pairs)
    doc_ids = pa.chunked_array(
        sampled_pairs[0].chunks + sampled_pairs[1].chunks, sampled_pairs[0].type
    ).unique()
    doc_ids_df = features_df.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))
    matched = (
        features_df.join(broadcast(doc_ids_df), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    features_by_id = dict(
        zip(matched["doc_id"].to_pylist(), matched["features"].to_numpy(), strict=True)
    )
    differences = [
        features_by_id[winner] - features_by_id[loser]
        for winner, loser in zip(*sampled_pairs.to_pydict().values(), strict=True)
        if winner in features_by_id and loser in features_by_id
    ]
    if not differences:
        return np.zeros(len(extract_text_features(b"")))
    # Pairs that share documents are not independent, so scale the penalty by the document count.
    return _minimise_loss(
        np.array(differences, float),
        ridge=_RIDGE_PENALTY / math.sqrt(len(features_by_id)),
    )


def strength(weights: np.ndarray) -> Column:
    return sum(col("features")[i] * float(weight) for i, weight in enumerate(weights))


def select_quantile_threshold(
    strengths_df: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    """Return a histogram-based strength threshold that rejects at most `reject_share` of documents.

    If `reject_share` is None, pick the threshold with the fewest errors on `labels`, which must
    have one row per document.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError(f"reject_share must lie between 0 and 1, not {reject_share}")
    histogram = (
        strengths_df.join(labels, "doc_id", "left")
        .groupBy(floor(col("strength") / STRENGTH_STEP))
        .agg(count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0))
    )
    bins, doc_counts, positive_counts, negative_counts = np.array(
        sorted(histogram.collect())
    ).T
    # Candidate thresholds lie midway between non-empty bins, or at either end of the histogram.
    candidates = np.concatenate(
        [bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1]
    )
    if reject_share is None:
        errors = np.append(0, np.cumsum(positive_counts - negative_counts))
        best = candidates[errors == errors.min()]
        threshold = best[np.argmin(abs(best - (best[0] + best[-1]) / 2))]
    else:
        threshold = candidates[
            np.count_nonzero(np.cumsum(doc_counts) <= reject_share * doc_counts.sum())
        ]
    return float(threshold * STRENGTH_STEP)


def _sample_rows(df: DataFrame, max_rows: int) -> pa.Table:
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(max_rows).toArrow()


def _minimise_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    scales = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), _MIN_FEATURE_SCALE)
    scaled = differences / scales
    weights = np.zeros(len(scales))
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = ridge * weights - scaled.T @ error_prob / len(scaled)
        hessian = (scaled.T * error_prob * (1 - error_prob)) @ scaled / len(scaled)
        step = np.linalg.solve(hessian + ridge * np.eye(len(scales)), gradient)
        weights -= step
        if abs(step).max() < 1e-9:
            break
    return weights / scales
