"""Compare the distributed language model with an in-memory n-gram reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dealtrail.llm import queries
from dealtrail.llm.language_model import TUNING_FOLDS, score_texts
from dealtrail.llm.ngram_counts import MAX_FAN_OUT, ShardRouting
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    ascii_lower,
    make_document_rows,
    split_words,
    with_conflicting_columns,
)

START, END = 0, 1
ORDER = 3


def events(text: str | None) -> list[tuple]:
    tokens = [START] * (ORDER - 1) + split_words(ascii_lower(text)) + [END]
    return [tuple(tokens[end - ORDER : end]) for end in range(ORDER, len(tokens) + 1)]


class ReferenceModel:
    def __init__(self, texts, model):
        self.model = model
        self.counts = Counter(
            e[-n:] for t in texts for e in events(t) for n in range(1, ORDER + 1)
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count

    def estimate(self, ngram: tuple) -> tuple[int, float]:
        context_count = self.contexts[ngram[:-1]]
        return context_count.bit_length(), self.counts[ngram] / max(context_count, 1)

    def probability(self, event: tuple, order: int = ORDER) -> float:
        if not order:
            return 1 / (self.model.vocabulary_size + 1)
        bucket, estimate = self.estimate(event[-order:])
        weight = self.model.weights[order - 1][bucket]
        return weight * estimate + (1 - weight) * self.probability(event, order - 1)


def generate_markov_text(rng: random.Random) -> str:
    """Generate synthetic text in which most words are determined by the previous two."""
    words = [rng.randrange(12), rng.randrange(12)]
    for _ in range(rng.randrange(60)):
        next_word = (3 * words[-1] + words[-2]) % 12
        words.append(next_word if rng.random() < 0.7 else int(rng.expovariate(0.1)))
    return " ".join(f"{rng.choice('wW')}{word}" for word in words)


def is_training(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 5 != 4


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    return (
        make_document_rows(generate_markov_text(rng) for _ in range(500))
        + EDGE_CASE_DOCUMENTS
    )


@pytest.fixture(scope="module")
def training_texts(rows):
    return [text for doc_id, text, _ in rows if is_training(doc_id)]


@pytest.fixture(scope="module")
def scoring(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows), "role", "block", "score")
    return score_texts(
        docs, col("doc_id") % 5 != 4, block_bytes=2_000, shard_tokens=9_000
    )


def test_scores_match_reference_model(rows, training_texts, scoring):
    reference = ReferenceModel(training_texts, scoring.model)
    n_tokens = reference.contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in reference.counts)
    assert scoring.model.vocabulary_size == vocab_size

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        counts = [reference.counts[event[-1:]] for event in events(text)]
        base_score = sum(
            math.log10((count + 0.5) / (n_tokens + 0.5 * (vocab_size + 1)))
            for count in counts
        )
        score = sum(math.log10(reference.probability(event)) for event in events(text))
        return (
            doc_id,
            is_training(doc_id),
            len(counts),
            sum(map(bool, counts)),
            n_tokens,
            base_score,
            score,
        )

    expected_rows = sorted(
        (build_expected_row(*row[:2]) for row in rows), key=lambda row: repr(row[:4])
    )
    actual_rows = sorted(scoring.scores.collect(), key=lambda row: repr(row[:4]))
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        assert actual[:5] == expected[:5] and actual[5:] == pytest.approx(
            expected[5:], rel=1e-9
        )


@pytest.mark.parametrize(
    "context", [(START, START), ("w1", "w2"), ("new", "w3"), ("new", "new")]
)
def test_probabilities_sum_to_one(training_texts, scoring, context):
    reference = ReferenceModel(training_texts, scoring.model)
    tokens = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + ["unknown"]
    assert sum(
        reference.probability((*context, token)) for token in tokens
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", range(1, ORDER + 1))
def test_interpolation_weights_maximise_tuning_fold_likelihood(
    training_texts, scoring, order
):
    tuning_texts = [
        t for t in training_texts if zlib.crc32((t or "").encode()) % TUNING_FOLDS == 0
    ]
    reference = ReferenceModel(
        [text for text in training_texts if text not in tuning_texts], scoring.model
    )
    by_bucket = defaultdict(list)
    for event in (event for text in tuning_texts for event in events(text)):
        bucket, estimate = reference.estimate(event[-order:])
        by_bucket[bucket].append((estimate, reference.probability(event, order - 1)))
    large_buckets = {
        bucket: pairs
        for bucket, pairs in by_bucket.items()
        if bucket and len(pairs) > 100
    }
    assert large_buckets
    for bucket, pairs in large_buckets.items():
        likelihoods = {
            weight: sum(
                math.log(weight * p_ngram + (1 - weight) * p_lower)
                for p_ngram, p_lower in pairs
            )
            for weight in (step / 200 for step in range(1, 200))
        }
        best_weight = max(likelihoods, key=likelihoods.get)
        assert scoring.model.weights[order - 1][bucket] == pytest.approx(
            best_weight, abs=0.02
        )


@pytest.mark.parametrize("max_fan_out", [3, 5], ids=["two levels", "one level"])
def test_relay_levels_do_not_change_scores(spark, rows, scoring, max_fan_out):
    options = {"block_bytes": 2_000, "shard_tokens": 9_000, "max_fan_out": max_fan_out}
    relayed = score_texts(documents(spark, rows), col("doc_id") % 5 != 4, **options)
    assert relayed.model.vocabulary_size == scoring.model.vocabulary_size
    assert_same_rows(relayed.scores, scoring.scores)


@pytest.mark.parametrize(
    ("shards", "levels"),
    [(1, 0), (MAX_FAN_OUT, 0), (MAX_FAN_OUT + 1, 1), (10**7, 1), (10**10, 2)],
)
def test_routing_covers_all_shards_with_bounded_fan_out(shards, levels):
    routing = ShardRouting.to(shards)
    assert routing.relay_levels == levels and routing.fan_out <= MAX_FAN_OUT
    assert shards <= routing.fan_out ** (levels + 1) < 1.1 * shards


def test_context_improves_scores_on_held_out_texts(scoring):
    held_out_df = scoring.scores.where("NOT trained AND doc_id < 500")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.8 * base_score


def test_model_beats_unigram_baseline_on_held_out_samples(spark, sample_data):
    held_out_df = queries.language_model_scores(
        spark, str(sample_data / "sf0.01")
    ).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_unknown_token_has_probability_one_without_training_data(spark):
    scores = score_texts(
        documents(spark, make_document_rows(["a b", None])), lit(False), order=2
    ).scores
    assert sorted(scores.collect()) == [
        (0, False, 3, 0, 0, 0, 0),
        (1, False, 1, 0, 0, 0, 0),
    ]
