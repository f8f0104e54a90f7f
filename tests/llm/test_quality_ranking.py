import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from dealtrail.llm import queries
from dealtrail.llm.quality_ranking import (
    extract_document_features,
    fit_weights,
    build_preference_pairs,
    score_quality,
    strength,
)
from dealtrail.sources.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_document_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_noisy_text(noise_fraction: float, seed: int) -> str:
    """Generate synthetic text with the given fraction of its words corrupted."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(200)]
    return " ".join(
        word + "###" * (position < noise_fraction * 200)
        for position, word in enumerate(words)
    )


def test_held_out_recall_exceeds_thresholds(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scores_df = queries.quality_scores(spark, data_dir)
    held_out_df = scores_df.where("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    recall = dict(
        held_out_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[1] > 0.95 and recall[0] > 0.6


def test_held_out_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_quality = when(queries.is_held_out(3), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = queries.read_table(spark, str(data_dir), "labels")
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    before_df, after_df = (
        queries.quality_scores(spark, str(path)) for path in (data_dir, tmp_path)
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())


def test_local_preference_pairs_recover_global_ranking(spark):
    features_df = extract_document_features(
        documents(
            spark, make_document_rows(generate_noisy_text(n / 60, n) for n in range(60))
        )
    )
    pairs = create_literal_df(
        spark, [(n, n + 8) for n in range(52)], "winner long, loser long"
    )
    strengths_df = features_df.orderBy("doc_id").select(
        strength(fit_weights(features_df, pairs))
    )
    assert (
        np.corrcoef(range(60), [row[0] for row in strengths_df.collect()])[0, 1] < -0.9
    )


def test_rejection_quantile_is_computed_over_all_documents(spark):
    docs = documents(
        spark, make_document_rows(generate_noisy_text(n / 100, n) for n in range(100))
    )
    labels = create_literal_df(
        spark, [(n, int(n < 50)) for n in (*range(9), *range(91, 100))], LABEL_SCHEMA
    )
    rejected = (
        score_quality(docs, labels, reject_share=0.3).where("predicted = 0").collect()
    )
    assert 27 <= len(rejected) <= 30 and min(row.doc_id for row in rejected) > 50


def test_preference_pairs_are_unique_and_capped(spark):
    labels = create_literal_df(
        spark, [(n, int(n % 3 > 0)) for n in range(300)], LABEL_SCHEMA
    )
    pairs = build_preference_pairs(labels, max_pairs=500).collect()
    assert len(set(pairs)) == len(pairs) <= 500
    assert all(winner % 3 and not loser % 3 for winner, loser in pairs)


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = (
        make_document_rows(generate_noisy_text(n % 2, n) for n in range(20))
        + EDGE_CASE_DOCUMENTS
    )
    edge_case_labels = [(0, 1), (1, 1), (None, 0), (2, None), (777, 0)]
    labels = create_literal_df(
        spark, [(n, 1 - n % 2) for n in range(14)] + edge_case_labels, LABEL_SCHEMA
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "features", "score", "quality"
    )
    scored_rows = score_quality(docs, labels).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert [by_id[n].predicted for n in range(20)] == [1 - n % 2 for n in range(20)]
    assert by_id[9001].score == by_id[9002].score


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_scores_tie_when_a_label_class_is_missing(spark, labels):
    scored_df = score_quality(
        documents(spark, make_document_rows("ab")),
        create_literal_df(spark, labels, LABEL_SCHEMA),
    )
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [(0.5, 1)] * 2
