"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import random

import pytest

from dealtrail.llm.decontamination import find_contamination
from dealtrail.sources.frames import create_literal_df
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_document_rows,
    prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def test_span_offsets_refer_to_original_text(spark):
    items = [
        (10, "Wie groß ist die Fläche?", "Forty-two acres"),
        (9, None, "ist die Fläche hier"),
    ]
    benchmark_df = create_literal_df(
        spark, items, "item_id long, question string, answer string"
    )
    text = "😀 so:  WIE groß -- ist\ndie Fläche hier? Not forty two acresx, but FORTY two acres"
    docs_df = documents(spark, make_document_rows([text, "wie groß ist es die Fläche"]))
    result_df = find_contamination(
        docs_df, benchmark_df, ["question", "answer"], window_words=4
    )
    contaminated, clean = result_df.collect()
    passages = [text[span.start : span.end] for span in contaminated.spans]
    assert passages == ["WIE groß -- ist\ndie Fläche hier", "FORTY two acres"]
    assert [(span.first_word, span.end_word) for span in contaminated.spans] == [
        (2, 8),
        (13, 16),
    ]
    assert (contaminated.n_words, contaminated.n_hit, contaminated.item_ids) == (
        16,
        9,
        ["10", "9"],
    )
    assert (clean.contaminated, clean.spans) == (False, [])


@pytest.mark.parametrize("size", [1, 2, 3, 10, 13])
def test_matches_ngrams_at_every_item_offset(spark, size):
    rng = random.Random(size)
    items = [prose(rng, 600), *(prose(rng, n, vocabulary=3) for n in range(4, 20))]
    texts = [
        items[0][start : start + length]
        for start in range(600)
        for length in (size - 1, size)
    ]
    texts += [prose(rng, 200, vocabulary=3) for _ in range(20)]

    def get_ngrams(words: list[str], length: int) -> list[tuple]:
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    benchmark_ngrams = [
        (n := min(size, len(item)), set(get_ngrams(item, n))) for item in items
    ]

    def compute_expected(words: list[str]) -> tuple:
        hits = [
            (str(item_id), start + offset)
            for item_id, (length, item_ngrams) in enumerate(benchmark_ngrams)
            for start, ngram in enumerate(get_ngrams(words, length))
            if ngram in item_ngrams
            for offset in range(length)
        ]
        return len({position for _, position in hits}), sorted(
            {item_id for item_id, _ in hits}
        )

    benchmark_df = create_literal_df(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    docs_df = documents(spark, make_document_rows(map(" ".join, texts)))
    result_df = find_contamination(docs_df, benchmark_df, window_words=size)
    assert result_df.select("n_hit", "item_ids").collect() == list(
        map(compute_expected, texts)
    )


def test_large_benchmark_filter_uses_single_udf_pass_and_no_shuffle(spark):
    text_expr = (
        "concat_ws(' ', transform(sequence(1, 100), n -> string(100 * id + n))) AS text"
    )
    benchmark_df = spark.range(5_000).selectExpr("id AS item_id", text_expr)
    result_df = find_contamination(
        documents(spark, make_document_rows("ab")), benchmark_df
    )
    plan = get_physical_plan(result_df.where("NOT contaminated"))
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sharded_automaton_matches_single_automaton(spark):
    rng = random.Random(2)
    texts = [" ".join(prose(rng, 60, vocabulary=4)) for _ in range(30)]
    docs_df = documents(spark, make_document_rows(texts) + EDGE_CASE_DOCUMENTS)
    items = [(n, " ".join(prose(rng, 3 + n, vocabulary=4))) for n in range(9)]
    benchmark_df = create_literal_df(spark, items, BENCHMARK_SCHEMA)
    unsharded_df = find_contamination(docs_df, benchmark_df, window_words=4)
    sharded_df = find_contamination(
        docs_df, benchmark_df, window_words=4, max_automaton_bytes=70
    )
    assert unsharded_df.where("contaminated").count() > 20
    assert sorted(sharded_df.collect(), key=repr) == sorted(
        unsharded_df.collect(), key=repr
    )


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = [(1, suffix), (1, suffix), (None, "twice over"), (2, None), (3, " ?! ")]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "n_hit", "window"
    )
    rows = find_contamination(
        docs_df, create_literal_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert [row[:3] for row in rows] == EDGE_CASE_DOCUMENTS
    hits = [(row.doc_id, row.n_hit, row.item_ids) for row in rows if row.contaminated]
    assert hits == [(9004, 12, ["1"]), (9006, 2, []), (9006, 2, [])]
    assert [row.n_words for row in rows[:3]] == [0, 0, 0]
    assert {row.window for row in rows} == {"mine"}


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_empty_benchmark_flags_no_documents(spark, items):
    result_df = find_contamination(
        documents(spark, make_document_rows("a")),
        create_literal_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert result_df.select("n_words", "contaminated").collect() == [(1, False)]
