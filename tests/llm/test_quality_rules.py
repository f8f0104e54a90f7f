import random

import pytest

from dealtrail.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_document_rows,
    prose,
    with_conflicting_columns,
)

MENU_TEXT = "Home | News | Contact"


def article(seed: int, length: int = 30) -> str:
    return " ".join(prose(random.Random(seed), length))


def evaluate_quality_rules(spark, rows, **thresholds) -> dict:
    result_df = apply_quality_rules(
        documents(spark, rows), limits=QualityThresholds(**thresholds)
    )
    return {row.doc_id: row for row in result_df.collect()}


def test_metric_values_and_threshold_boundaries(spark):
    repeated_phrase = "a b c d e x a b c d e"
    texts = [
        "é# <b>\n\n\né# <b>\nÉ# <b>",
        f"{repeated_phrase} {article(1, 39)}",
        f"{repeated_phrase} {article(1, 38)}",
    ]
    rows = evaluate_quality_rules(
        spark, make_document_rows([*texts, "z " * 12, article(2, 10), article(3, 9)])
    )
    assert [rows[0][name] for name in METRIC_COLUMNS] == [6, 15, 9, 1, 0]
    assert [rows[doc_id].n_repeat_words for doc_id in (1, 2, 3)] == [10, 10, 12]
    assert [rows[doc_id].kept for doc_id in range(6)] == [
        False,
        True,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.usefixtures("tiny_slices", "no_broadcasts")
def test_removes_line_only_on_hosts_where_it_is_frequent(spark):
    rows = evaluate_quality_rules(
        spark,
        [
            *((n, f"{MENU_TEXT}\n{article(n)}", "busy") for n in range(40)),
            *((n, f"{MENU_TEXT}\n{article(n)}", "at the limit") for n in range(40, 44)),
            (50, f"{MENU_TEXT.upper()} \n{article(50, 9)}", "busy"),
        ],
    )
    assert (rows[0].text, rows[0].n_words_removed, rows[0].kept) == (
        article(0),
        5,
        True,
    )
    assert rows[40].text.startswith(MENU_TEXT) and rows[40].kept
    assert (rows[50].base_failed, rows[50].depleted, rows[50].kept) == (
        False,
        True,
        False,
    )


@pytest.mark.parametrize(("ceiling", "removed"), [(1_000, 0), (7, 1)])
def test_line_threshold_scales_with_host_size_up_to_ceiling(spark, ceiling, removed):
    texts = [f"{MENU_TEXT}\n" * (n < 8) + article(n) for n in range(100)]
    rows = evaluate_quality_rules(
        spark, make_document_rows(texts), line_percent=10, line_ceiling=ceiling
    )
    assert rows[0].n_lines_removed == removed


def test_exact_duplicates_are_not_rejected_as_boilerplate(spark):
    assert all(
        row.kept
        for row in evaluate_quality_rules(
            spark, make_document_rows([article(1)] * 50)
        ).values()
    )


def test_evaluates_every_edge_case_row(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "kept", "words", "lines", "host"
    )
    rows = apply_quality_rules(docs).collect()
    assert sorted((row[:3] for row in rows), key=repr) == sorted(
        EDGE_CASE_DOCUMENTS, key=repr
    )
    assert [(row.doc_id, row.n_words) for row in rows if row.kept] == [(9004, 120_000)]
    assert {row.n_words for row in rows if not row.text} == {0}
    assert {(row.words, row.host, row["a.b c"]) for row in rows} == {("mine",) * 3}
