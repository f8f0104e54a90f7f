"""Score texts with an n-gram model of the corpus, smoothed by deleted interpolation.

In Jelinek-Mercer smoothing, each order interpolates its maximum-likelihood estimate with the next
lower order:

    P(word | context) = w * count(context, word) / count(context) + (1 - w) * P(word | shorter)

The weight w depends on the log2 bucket of the context's count. Unigrams are interpolated with a
uniform distribution over the vocabulary plus one unknown word. The weights are fitted by
expectation-maximisation on a held-out tenth of the training texts, using counts from the rest.

The model has about as many n-grams as the corpus has words, so it stays distributed, and it is
never pruned. Texts are packed into blocks, and `ngram_counts` gives each block the total counts of
only the n-grams it contains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, monotonically_increasing_id, when

from dealtrail.llm import arrays, ngram_counts
from dealtrail.llm.ngram_counts import (
    COUNTED,
    MAX_FAN_OUT,
    ROLES,
    TUNING,
    UNSEEN,
    ShardRouting,
)
from dealtrail.llm.text import null_to_empty
from dealtrail.llm.workspace import Workspace, materialize_result
from dealtrail.operators.joins import union_by_name

TUNING_FOLDS = 10

# A task holds one block or one shard at a time, so these two limits bound its memory usage.
BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1 << 20

_START, _END = np.uint64(1), np.uint64(2)
_NUM_BUCKETS = 64
_RATIO_STEPS = 64
_EM_ITERATIONS = 500

_SCORE_SCHEMA = (
    "trained boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class CorpusSize(NamedTuple):
    texts: int
    tokens: int


@dataclass(frozen=True)
class InterpolationModel:
    """Driver-side model parameters: the vocabulary size and a weight per order and bucket."""

    vocabulary_size: int
    weights: tuple[np.ndarray, ...] = ()


@dataclass(frozen=True)
class ScoringResult:
    scores: DataFrame
    model: InterpolationModel


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    max_fan_out: int = MAX_FAN_OUT,
) -> ScoringResult:
    """Train on the documents where `is_training` is true, then score all documents.

    Each text is tokenised into ASCII-lowercased words plus an end token; null and empty texts have
    only the end token. The scores have one row per input row, with `doc_id`, a `trained` flag,
    `n_tokens`, `n_known` (tokens seen in training), the corpus's `train_tokens`, and two log10
    probabilities: `base_score` from unigram counts with add-0.5 smoothing, and the model's `score`.

    Duplicate texts are counted each time. All copies fall on the same side of the tuning split, so
    that leakage does not inflate the highest-order weights. A null `is_training` is treated as
    false. Without training texts, the unknown word has probability 1 and all scores are 0. Other
    columns are not read, and empty input yields no rows.
    """
    if order < 1:
        raise ValueError(f"order must be positive, not {order}")
    id_type = docs.select("doc_id").dtypes[0][1]
    with Workspace(docs.sparkSession) as workspace:
        blocks = workspace.materialize(
            _build_token_blocks(docs, is_training, id_type, block_bytes)
        )
        sizes_by_role = (
            blocks.groupBy("role")
            .agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
            .collect()
        )
        counted_size, training_size, corpus_size = (
            CorpusSize(
                *(
                    sum(row[i] for row in sizes_by_role if row.role <= max_role)
                    for i in (1, 2)
                )
            )
            for max_role in ROLES
        )
        routing = ShardRouting.to(
            max(1, math.ceil(corpus_size.tokens / shard_tokens)), max_fan_out
        )
        totals = [
            _aggregate_ngram_counts(blocks, n, routing, workspace)
            for n in range(1, order + 1)
        ]

        model = InterpolationModel(totals[0].agg(F.sum("n_types")).first()[0] or 0)
        tuning_blocks = blocks.where(col("role") == TUNING)
        for n in range(1, order + 1):
            counts = union_by_name(totals[:n]).where(col("role") == TUNING)
            histogram = _apply_with_counts(
                tuning_blocks,
                counts.withColumn("totals", col("counted_totals")),
                partial(_build_tuning_histogram, model, counted_size),
                "bucket long, ratio double, tokens long",
            )
            bins = histogram.groupBy("bucket", "ratio").sum("tokens").collect()
            model = replace(model, weights=(*model.weights, _fit_weights(sorted(bins))))

        scores = _apply_with_counts(
            blocks,
            union_by_name(totals),
            partial(_score_block, model, training_size),
            f"doc_id {id_type}, {_SCORE_SCHEMA}",
        )
        return ScoringResult(materialize_result(scores), model)


def _build_token_blocks(
    docs: DataFrame, is_training: Column, id_type: str, block_bytes: int
) -> DataFrame:
    """Pack tokenised texts into single-role blocks. Block ids are retry-safe once materialised."""
    text = null_to_empty("text")
    is_tuning = crc32(text.cast("binary")) % TUNING_FOLDS == 0
    role = when(is_training, when(is_tuning, TUNING).otherwise(COUNTED)).otherwise(
        UNSEEN
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for role_id in ROLES:
                role_batch = batch.filter(pc.equal(batch["role"], role_id))
                yield from map(
                    _pack_block, arrays.split_batch(role_batch, "text", block_bytes)
                )

    return (
        docs.select(
            col("doc_id").alias("doc_id"), text.alias("text"), role.alias("role")
        )
        .mapInArrow(
            pack_batches,
            f"role int, doc_ids array<{id_type}>, n_tokens long, "
            "vocabulary binary, tokens binary, lengths binary",
        )
        .withColumn("block", monotonically_increasing_id())
    )


def _pack_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, tokens, lengths = arrays.hash_words(texts["text"])
    return pa.record_batch(
        {
            "role": texts["role"][:1],
            "doc_ids": pa.ListArray.from_arrays([0, len(texts)], texts["doc_id"]),
            "n_tokens": [len(tokens) + len(texts)],
            "vocabulary": [vocabulary.tobytes()],
            "tokens": arrays.encode_varints(tokens, np.array([0, len(tokens)])),
            "lengths": arrays.encode_varints(lengths, np.array([0, len(lengths)])),
        }
    )


class _TokenBlock:
    """A block's concatenated tokens, with each text's offset in `starts`."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        vocabulary, _ = arrays.unpack_binary(row["vocabulary"], np.uint64)
        n_words = arrays.decode_varints(row["lengths"])
        words = vocabulary[arrays.decode_varints(row["tokens"])]
        self.tokens = np.insert(words, np.cumsum(n_words), _END)
        self.lengths = n_words + 1
        self.starts = arrays.lengths_to_offsets(self.lengths)[:-1]

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, padding the start of each text."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = arrays.extend_hash(self.before(hashes, _START), self.tokens)
        return hashes

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def _aggregate_ngram_counts(
    blocks: DataFrame, order: int, routing: ShardRouting, workspace: Workspace
) -> DataFrame:
    """Return the training counts of each block's n-grams, per block and shard, sorted by hash."""
    num_shards = routing.fan_out

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            hashes, offsets = arrays.run_length_encode(
                np.sort(_TokenBlock(row).ngrams(order))
            )
            block_id, role = row["block"][0], row["role"][0]
            yield ngram_counts.build_count_requests(
                block_id, role, hashes, np.diff(offsets), num_shards
            )

    requests = blocks.drop("doc_ids").mapInArrow(
        build_requests, ngram_counts.REQUEST_SCHEMA
    )
    responses = ngram_counts.resolve_count_requests(requests, routing, workspace)
    return workspace.materialize(responses.withColumn("order", lit(order)))


def _apply_with_counts(
    blocks: DataFrame,
    totals: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    counts_by_block = totals.select("block", "order", "shard", "totals").groupBy(
        "block"
    )
    cogrouped = blocks.groupBy("block").cogroup(counts_by_block)
    return cogrouped.applyInArrow(lambda row, counts: func(row, counts), schema)


def _iter_ngram_estimates(
    block: _TokenBlock, answers: pa.Table, size: CorpusSize
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-token n-gram counts, probability estimates and context buckets, from order 1 up."""
    context_counts = np.full(len(block.tokens), size.tokens)
    for order in range(1, pc.max(answers["order"]).as_py() + 1):
        order_totals = answers.filter(pc.equal(answers["order"], order)).sort_by(
            "shard"
        )
        _, ranks = np.unique(block.ngrams(order), return_inverse=True)
        counts = arrays.decode_varints(order_totals["totals"])[ranks]
        yield counts, counts / np.maximum(context_counts, 1), np.frexp(context_counts)[
            1
        ]
        # Every word is followed by a token, so an n-gram's count is also its count as a context.
        context_counts = block.before(counts, size.texts)


def _build_tuning_histogram(
    model: InterpolationModel, size: CorpusSize, row: pa.Table, answers: pa.Table
) -> pa.Table:
    """Count tokens by context bucket and ratio of the next order's estimate to the current model's.

    These are sufficient statistics for the next order's weights. Ratios are quantised to about 1%
    to bound the number of bins.
    """
    estimates = _iter_ngram_estimates(_TokenBlock(row), answers, size)
    probability = 1 / (model.vocabulary_size + 1)
    for weights, (_, estimate, buckets) in zip(model.weights, estimates, strict=False):
        probability += weights[buckets] * (estimate - probability)
    _, estimate, buckets = next(estimates)
    mantissa, exponent = np.frexp(estimate / probability)
    ratio = np.ldexp(np.round(mantissa * _RATIO_STEPS) / _RATIO_STEPS, exponent)
    token_bins = pa.table({"bucket": buckets.astype(np.int64), "ratio": ratio})
    histogram = token_bins.group_by(["bucket", "ratio"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return histogram.rename_columns({"count_all": "tokens"})


def _fit_weights(bins: list[tuple[int, float, int]]) -> np.ndarray:
    """Fit each bucket's weight by expectation-maximisation. Pseudocounts of 0.5 keep 0 < w < 1."""
    buckets, ratios, token_counts = np.array(bins, float).reshape(-1, 3).T
    buckets = buckets.astype(int)
    bucket_totals = np.bincount(buckets, token_counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    for _ in range(_EM_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        weights = (np.bincount(buckets, expected_counts, _NUM_BUCKETS) + 0.5) / (
            bucket_totals + 1
        )
    for bucket in range(2, _NUM_BUCKETS):
        if not bucket_totals[bucket]:
            weights[bucket] = weights[bucket - 1]
    # Bucket 0 holds unseen contexts, which have no maximum-likelihood estimate.
    weights[0] = 0
    return weights


def _score_block(
    model: InterpolationModel, size: CorpusSize, row: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _TokenBlock(row)
    probability = 1 / (model.vocabulary_size + 1)
    unigram_counts = None
    estimates = _iter_ngram_estimates(block, answers, size)
    for weights, (counts, estimate, buckets) in zip(
        model.weights, estimates, strict=True
    ):
        probability += weights[buckets] * (estimate - probability)
        unigram_counts = counts if unigram_counts is None else unigram_counts
    base_probability = (unigram_counts + 0.5) / (
        size.tokens + 0.5 * (model.vocabulary_size + 1)
    )
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "trained": np.full(len(block.starts), row["role"][0].as_py() != UNSEEN),
            "n_tokens": block.lengths,
            "n_known": block.sum_by_text(np.minimum(unigram_counts, 1)),
            "train_tokens": np.full(len(block.starts), size.tokens),
            "base_score": block.sum_by_text(np.log10(base_probability)),
            "score": block.sum_by_text(np.log10(probability)),
        }
    )
